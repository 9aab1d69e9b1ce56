"""Training data selection for the document classifiers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tasks import sanitize_text


@dataclass(frozen=True)
class HoldOut:
    """A holdout split of the documents where the CRC-32 of the id string, modulo ``folds``, equals ``fold``."""

    folds: int
    fold: int

    @property
    def column(self) -> Column:
        """Whether a row is in the holdout set. Rows with a null id are never held out."""
        return F.coalesce(
            F.crc32(F.col("doc_id").cast("string")) % self.folds == self.fold,
            F.lit(False),
        )


def sample_training_docs(
    docs: DataFrame,
    labels: DataFrame,
    target: str,
    max_rows: int,
    *extra_columns: Column
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents deterministically by id hash.

    Returns ``doc_id``, ``label``, ``text`` and ``extra_columns``, deduplicated by id. Labels other than
    0 and 1 are ignored, as are ids with conflicting labels.
    """
    mean_labels = (
        labels.filter(F.col(target).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(target).alias("label"))
    )
    valid_labels = mean_labels.filter("label IN (0, 1)").join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = docs.select(
        "doc_id", F.struct(sanitize_text(), *extra_columns).alias("row")
    ).join(F.broadcast(sampled_labels), "doc_id")
    sample = labelled_docs.groupBy(
        "doc_id", F.col("label").cast("int").alias("label")
    ).agg(F.min("row").alias("row"))
    return sample.select("doc_id", "label", "row.*")
