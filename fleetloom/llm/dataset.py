"""Dataset tables read by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from fleetloom.sources.dataset import DatasetTable

DOCUMENTS = DatasetTable("documents")
LABELS = DatasetTable("labels")
BENCHMARK = DatasetTable("benchmark")
EMBEDDINGS = DatasetTable("embeddings")


def is_held_out() -> Column:
    """Return true for the 20% of documents whose labels are reserved for evaluation and excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
