"""What counts as one JSON object, for documents, listing pages and request bodies alike."""

import pytest
from pyspark.sql import functions as F

from lakeforge.functions.nested import is_json_object
from lakeforge.operators.documents import build_silver, parse_raw_lines
from lakeforge.operators.quality import quarantine_violations, schema_drift_report
from lakeforge.operators.requests import first_arrivals, validate

DOCUMENT = '{"id": 1, "name": "a"}'
CASES = [(DOCUMENT, True), (DOCUMENT + "\n", True), ("\t" + DOCUMENT, True), (DOCUMENT + DOCUMENT, False),
         (DOCUMENT + "," + DOCUMENT, False), (DOCUMENT + "}", False), (DOCUMENT + "]", False), (DOCUMENT + "] junk", False),
         (DOCUMENT + "],[" + DOCUMENT, False), ("5", False), ("{'id': 1, 'name': 'a'}", False),
         ('{"id": 1, "name": "a", "x": NaN}', False), (f"[{DOCUMENT}]", False), ("null", False), ("", False), (None, False)]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(str(k), text) for k, (text, _) in enumerate(CASES)], "row_id string, line string")


def test_documents(lines):
    want = {str(k): valid for k, (_, valid) in enumerate(CASES)}
    assert {r[0]: r[1] for r in lines.select("row_id", is_json_object(F.col("line"))).collect()} == want
    assert {r["row_id"]: not r["malformed"] for r in parse_raw_lines(lines).collect()} == want
    assert {r["row_id"]: r["name"] == "a" for r in build_silver(lines, keep=("row_id",)).collect()} == want


def test_request_bodies(spark):
    fields = ("hp", "attack", "defense", "special_attack", "special_defense", "speed", "height", "weight")
    body = "{" + ", ".join(f'"{f}": 7' for f in fields) + "}"
    bodies = [body + "\n", body + "}", body.replace('"', "'"), body.replace('"hp": 7', '"hp": "35\\n"'), body + "]"]
    requests = spark.createDataFrame([(k, "c", b) for k, b in enumerate(bodies)], "request_id long, client_id string, body string")
    requests = requests.withColumns({"sent_at": F.current_timestamp(), "received_at": F.current_timestamp()})
    assert {r["request_id"]: r["valid"] for r in validate(requests).collect()} == {0: True, 1: False, 2: False, 3: False, 4: False}
    assert first_arrivals(requests).count() == 5


def test_a_nameless_stat_hides_no_missing_key(spark):
    line = '{"id": 1, "stats": [{"base_stat": 1, "stat": {"name": null}}], "types": [{"type": {"name": "x"}}]}'
    row = quarantine_violations(spark.createDataFrame([("r", line)], "row_id string, line string")).first()
    assert len(row["problems"]) == 6


def test_a_repeated_key_counts_once(spark):
    rows = spark.createDataFrame([('{"id": 1, "id": null}',), ('{"id": 2}',)], "line string")
    assert [(r["field"], r["n_docs"], r["n_null"]) for r in schema_drift_report(rows).collect()] == [("id", 2, 1)]
