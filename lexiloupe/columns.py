"""Column names and label values shared by all jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from lexiloupe.errors import InvalidSettings, MissingColumns

ID = "review_id"
TITLE = "titre"
BODY = "corps"
LABEL = "avis"
REVISION = "revision"

# The concatenated review text, followed by the output of each cleaning stage in order.
TEXT = "text"
LOWERCASED = "texte_lowercased"
NO_STOPWORDS = "texte_no_stopwords"
CLEANED = "texte_lemmatized"

POSITIVE = "positif"
NEGATIVE = "négatif"
SENTIMENTS = (POSITIVE, NEGATIVE)


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail fast with `MissingColumns` if any of `names` is missing from `df`."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumns(f"the input lacks {missing}; it has {df.columns}")


def columns_except(df: DataFrame, *names: str) -> list[str]:
    """Return the columns of `df` excluding `names`, in their original order."""
    return [name for name in df.columns if name not in names]


@dataclass(frozen=True)
class ColumnNames:
    """Column mapping for an input table: its id, ordered text columns and optional label."""

    id: str = ID
    texts: Sequence[str] = (TITLE, BODY)
    label: str | None = LABEL

    def __post_init__(self):
        if isinstance(self.texts, str) or not self.texts:
            raise InvalidSettings(
                f"texts must list at least one column, not {self.texts!r}"
            )

    @property
    def contents(self) -> list[str]:
        """The text and label columns, which a CSV header must contain."""
        return [name for name in (*self.texts, self.label) if name is not None]

    def standardize(self, df: DataFrame) -> DataFrame:
        """Map `df` to the standard schema that all jobs accept. The label column is optional."""
        require_columns(df, self.id, *self.texts)
        column_exprs = {ID: col(self.id), TEXT: concat_ws(" ", *self.texts)}
        if self.label in df.columns:
            column_exprs[LABEL] = col(self.label).cast("string")
        standard_columns = (ID, TITLE, BODY, TEXT, LABEL)
        extra_columns = columns_except(
            df, self.id, *self.texts, self.label, *standard_columns
        )
        return df.select(
            *(column.alias(name) for name, column in column_exprs.items()),
            *extra_columns,
        )
