"""Caches embeddings from slow or costly models, so each text is embedded once across runs."""

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.functions.embedders import Embedder, embed
from noteloom.functions.keys import fingerprint
from noteloom.functions.text import has_words
from noteloom.scaling.scratch import materialize, scratch_path
from noteloom.scaling.sizes import fits_broadcast
from noteloom.scaling.skew import lookup
from noteloom.schemas import TableSpec
from noteloom.sources.layouts import BucketedLayout, bucket_count_for_bytes
from noteloom.sources.tables import Table

_COLUMNS = {"text_key": "binary", "owner": "string", "vector": "array<float>"}


class EmbeddingCache:
    """A persistent table of one model's vectors, keyed by text fingerprint.

    Vectors are much larger than their texts, so each is bucketed by its text's first owner (such as
    a note), and input rows are shuffled to those buckets. Only vectors of texts shared between
    owners are shuffled.
    """

    def __init__(self, spark: SparkSession, root: str, embedder: Embedder) -> None:
        model_hash = hashlib.sha256(
            f"{embedder.name}/{embedder.dimension}".encode()
        ).hexdigest()
        spec = TableSpec(
            f"vectors_{model_hash[:16]}", _COLUMNS, layout=BucketedLayout("owner")
        )
        self._table = Table(spark, root, spec)
        self._embedder = embedder

    def fill(self, texts: DataFrame, texts_per_commit: int = 1_000_000) -> int:
        """Embed and cache the distinct texts that are not cached yet.

        `texts` has two columns: the text, then its owner. Returns the number of buckets needed for
        a table of all the texts and their vectors.

        Results are committed in batches, so an interruption loses only the current batch. Texts
        that fail to embed are not cached, so the next run retries them.
        """
        spark = texts.sparkSession
        texts = texts.toDF("text", "owner")
        num_texts, text_bytes = texts.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        num_batches = math.ceil(num_texts / texts_per_commit)
        estimated_bytes = (text_bytes or 0) + 4 * self._embedder.dimension * num_texts
        num_partitions = bucket_count_for_bytes(
            spark, estimated_bytes, spark.sparkContext.defaultParallelism
        )
        pending = (
            texts.filter(has_words(F.col("text")))
            .groupBy(fingerprint(F.col("text")).alias("text_key"))
            .agg(
                F.first("text").alias("text"),
                F.min(F.col("owner").cast("string")).alias("owner"),
            )
            .join(
                self._table.read().select("text_key", F.lit(1).alias("done")),
                "text_key",
                "left",
            )
            .filter(F.col("done").isNull())
            .drop("done")
            .withColumn("part", F.pmod(F.xxhash64("text_key"), max(num_batches, 1)))
        )
        staging_path = scratch_path(spark, "pending-texts")
        pending.write.partitionBy("part").parquet(staging_path)
        pending = spark.read.schema(pending.schema).parquet(staging_path)
        for batch_id in range(num_batches):
            vectors = (
                pending.filter(F.col("part") == batch_id)
                .repartition(num_partitions, "owner")
                .select(
                    "text_key",
                    "owner",
                    embed(F.col("text"), self._embedder).alias("vector"),
                )
            )
            self._table.append(
                vectors.filter(F.col("vector").isNotNull()), num_partitions
            )
        return bucket_count_for_bytes(spark, estimated_bytes)

    def attach(
        self,
        df: DataFrame,
        text_column: str,
        vector_column: str,
        owner_column: str,
        buckets: int = 1,
    ) -> DataFrame:
        """Add `vector_column` with the cached vector for `text_column`, or null on a cache miss.

        The output is partitioned by `owner_column` into `buckets`, the count returned by `fill`.
        """

        def repartition_by_owner(input_df: DataFrame) -> DataFrame:
            return (
                input_df.repartition(buckets, owner_column) if buckets > 1 else input_df
            )

        def join_cached_vectors(input_df: DataFrame) -> DataFrame:
            # Match the key by range: a second equi-join key would make Spark shuffle the cache too.
            join_condition = F.expr(
                "text_owner = its_owner AND text_key >= its_key AND text_key <= its_key"
            )
            return (
                input_df.hint("shuffle_hash")
                .join(cached, join_condition)
                .drop("its_key", "its_owner")
            )

        keyed = df.withColumn("text_key", fingerprint(F.col(text_column)))
        cached = self._table.read().toDF("its_key", "its_owner", vector_column)
        vector_lookup = cached.toDF("text_key", "text_owner", vector_column)
        if fits_broadcast(cached):
            return (
                repartition_by_owner(keyed)
                .join(vector_lookup, "text_key", "left")
                .drop("text_key", "text_owner")
            )
        keyed = materialize(
            lookup(keyed, vector_lookup.drop(vector_column), "text_key", "left")
        )
        is_owner = F.coalesce(
            F.col("text_owner") == F.col(owner_column).cast("string"), F.lit(False)
        )
        non_owner_rows = keyed.filter(~is_owner)
        shared_vectors = join_cached_vectors(
            non_owner_rows.select("text_key", "text_owner").distinct()
        )
        shared_vectors = shared_vectors.unionByName(
            vector_lookup.filter("text_owner IS NULL")
        ).drop("text_owner")
        non_owner_embedded = repartition_by_owner(
            lookup(non_owner_rows, shared_vectors, "text_key", "left")
        )
        embedded = join_cached_vectors(keyed.filter(is_owner)).unionByName(
            non_owner_embedded
        )
        return embedded.drop("text_key", "text_owner")
