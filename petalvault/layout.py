"""Schema definitions for the records that the jobs process."""

from dataclasses import dataclass

from pyspark.sql.types import DoubleType, StringType, StructField, StructType


@dataclass(frozen=True)
class Layout:
    """A flat record layout: numeric measure columns followed by one string label column."""

    measures: tuple[str, ...]
    label: str

    def __post_init__(self) -> None:
        if not self.measures or len(set(self.columns)) != len(self.columns):
            raise ValueError(
                "a layout needs at least one measure, and no column name twice"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """All column names, in file order."""
        return (*self.measures, self.label)

    @property
    def header(self) -> str:
        """The CSV header line."""
        return ",".join(self.columns)

    @property
    def schema(self) -> StructType:
        """The typed schema, with measures as doubles and the label as a string."""
        measure_fields = [StructField(name, DoubleType()) for name in self.measures]
        return StructType([*measure_fields, StructField(self.label, StringType())])

    @property
    def text_schema(self) -> str:
        """The all-string DDL schema used for encrypted or published records."""
        return ", ".join(f"`{name}` string" for name in self.columns)


FLOWERS = Layout(
    ("sepal_length", "sepal_width", "petal_length", "petal_width"), "species"
)
DEFAULT_LABEL = "Iris-setosa"
