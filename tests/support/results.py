"""Expected schemas of query results."""

MEASURES_SCHEMA = (
    "sepal_length double, sepal_width double, petal_length double, petal_width double"
)
RECORD_SCHEMA = f"{MEASURES_SCHEMA}, species string"
STRING_RECORD_SCHEMA = RECORD_SCHEMA.replace("double", "string")
