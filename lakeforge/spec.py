"""Names and constants that fix the shape of the catalog's tables."""

from __future__ import annotations

# Stat keys looked up in a document's `stats` list, paired with the silver
# column each one fills.  The keys compare exactly (case-sensitive).
STAT_KEYS: tuple[tuple[str, str], ...] = (
    ("hp", "hp"),
    ("attack", "attack"),
    ("defense", "defense"),
    ("special-attack", "special_attack"),
    ("special-defense", "special_defense"),
    ("speed", "speed"),
)

STAT_COLUMNS: tuple[str, ...] = tuple(col for _, col in STAT_KEYS)

# The twelve silver columns, in table order.
SILVER_COLUMNS: tuple[str, ...] = (
    "id", "name", "hp", "attack", "defense", "special_attack", "special_defense",
    "speed", "primary_type", "secondary_type", "height", "weight",
)

# The eight numeric model inputs, in feature order, and the label.
FEATURES: tuple[str, ...] = (
    "hp", "attack", "defense", "special_attack", "special_defense", "speed",
    "height", "weight",
)
LABEL = "primary_type"

# Top-level document fields the flattening reads.
EXPECTED_DOCUMENT_FIELDS: tuple[str, ...] = ("id", "name", "height", "weight", "stats", "types")

# Fixed nested read schema for landed documents (only the fields used).
DOCUMENT_SCHEMA = (
    "id BIGINT, name STRING, height BIGINT, weight BIGINT, "
    "stats ARRAY<STRUCT<base_stat: BIGINT, stat: STRUCT<name: STRING>>>, "
    "types ARRAY<STRUCT<slot: BIGINT, type: STRUCT<name: STRING>>>"
)

# Listing page body: the cursor link and the listed items.
LISTING_SCHEMA = "next STRING, results ARRAY<STRUCT<name: STRING, url: STRING>>"

# Scoring requests carry the eight features as JSON fields of these names.
REQUEST_FIELDS: tuple[str, ...] = FEATURES

# Hyper-parameter grid of the tuning search: learning rates, round counts, leaf caps.
GRID_LEARNING_RATES: tuple[float, ...] = (0.05, 0.1)
GRID_ROUNDS: tuple[int, ...] = (100, 200)
GRID_MAX_LEAVES: tuple[int, ...] = (31, 63)

TEST_FRACTION_NUM, TEST_FRACTION_DEN = 3, 10   # 30% stratified holdout
SPLIT_SEED = 42
N_FOLDS = 5
MAX_BINS = 255
MIN_SAMPLES_LEAF = 20
EARLY_STOP_MIN_ROWS = 10_000
EARLY_STOP_VALID_FRACTION = 0.1
EARLY_STOP_PATIENCE = 10
EARLY_STOP_TOL = 1e-7
