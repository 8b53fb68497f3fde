"""Per-document token counts for budgeting a training run."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from moderato.llm.batches import make_batch_udf
from moderato.llm.frames import select_valid_documents
from moderato.llm.vocabularies import Vocabulary


def token_count_column(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the BPE token count of a non-null text column.

    Each task pre-tokenizes a batch of texts and stores the distinct pre-tokens in one ragged array. Each vectorised
    step then merges the lowest-ranked pair in every pre-token, until no mergeable pairs remain.
    """
    return make_batch_udf(lambda texts: pa.array(vocabulary.count(texts)), "long")(text)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 4096
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (`n_tokens > limit`) without a shuffle.

    Null or empty texts have zero bytes and tokens. Long texts are never truncated, and rows are not deduplicated.
    """
    sizes = select_valid_documents(docs).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_count_column(col("text"), vocabulary).alias("n_tokens"),
    )
    return sizes.withColumn("over_limit", col("n_tokens") > limit)
