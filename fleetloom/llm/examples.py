"""Sample labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from fleetloom.llm.corpus import sanitize_text

MAX_EXAMPLES = 10_000


def sample_labelled_texts(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label_col`` for at most ``max_examples`` documents, sampled by a hash of ``doc_id``.

    Null labels are ignored. Identical texts are deduplicated, keeping the maximum label. Only the sampled labels are
    broadcast, so the corpus isn't shuffled.
    """
    valid_labels_df = (
        labels_df.select("doc_id", label_col)
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_df = broadcast(
        valid_labels_df.orderBy(xxhash64("doc_id"), label_col).limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
    return labelled_df.groupBy(sanitize_text().alias("text")).agg(
        F.max(label_col).alias(label_col)
    )
