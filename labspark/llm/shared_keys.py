"""Which hashes of a document also occur elsewhere, found with Spark aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keys_by_document(keys: DataFrame, only_later: bool = False) -> DataFrame:
    """(doc_id, keys): each document's keys that occur more than once.

    ``keys`` has doc_id, key and n (occurrences in that document), one row a
    document and key.  With ``only_later``, a document lists just the keys that
    a document of smaller id has too.  Counts are summed before the shuffle, and
    the join meets one row a key, so a key of very many documents stays cheap.
    """
    total = keys.groupBy("key").agg(F.sum("n").alias("total"), F.min("doc_id").alias("first_doc"))
    if only_later:
        found = keys.join(total.where("total > 1").select("key", "first_doc"), "key").where("doc_id > first_doc")
    else:
        found = keys.join(total.where("total > 1").select("key"), "key")
    return found.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
