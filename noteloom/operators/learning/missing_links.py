"""Link prediction: suggests links that a note is probably missing.

Candidates come from four sources: notes with a similar vector, notes that link to the note, the
most linked notes in its folder, and the most linked notes overall. A single-pass regression learns
the weight of each signal, using existing links among the candidates as labels.

All unlinked notes are then ranked, whether or not they are candidates. Those without a signal are
scored in blocks by cosine similarity, folder and popularity, and tasks emit only each block's top
results. In a large vault, a query prunes blocks whose upper bound is below its k-th best score.
"""

import json
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from noteloom.functions.matrices import to_matrix
from noteloom.functions.paths import parent_folder
from noteloom.functions.vectors import SCORE_DECIMALS, dot, is_nonzero_vector
from noteloom.operators.frames import union_by_name
from noteloom.operators.search.balls import INNER_PRODUCT
from noteloom.operators.search.descent import PrunedBatch, find_similar_notes
from noteloom.operators.search.kernels import Ranking, Scorer
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.sizes import ConfigurableLimit
from noteloom.scaling.skew import lookup, top_n_per_group

LISTED_LINKS = ConfigurableLimit("spark.noteloom.listedLinks", 1000)
"""Approximate limit on a note's links per query row. Hubs above it are split into shards."""

_SIGNS = ("nearness", "links_back", "leads_folder", "leads_vault")
_FEATURES = (*_SIGNS, "cosine", "same_folder", "popularity")
# Round the learned weights to remove floating-point noise from Spark's summation order.
_WEIGHT_DECIMALS = 3
# A pair can be scored as a candidate, in the global search and in the per-folder search.
_SCORES_PER_PAIR = 3


class CandidateConfig(NamedTuple):
    """Number of `similar` and most linked (`leaders`) candidates, and the search `reach`."""

    similar: int
    reach: float
    leaders: int


def suggest_links(
    notes: DataFrame,
    edges: DataFrame,
    vectors: DataFrame,
    count: int,
    config: CandidateConfig,
    dimension: int,
) -> DataFrame:
    """Suggest `count` new links per note with an outgoing edge: `note_id`, `rank`, `suggested_id`.

    A note gets fewer only if it already links to all remaining notes. `vectors` must be unit
    length, and a note without a vector has a cosine similarity of 0 with all notes.
    """
    zero_vector = F.array_repeat(F.lit(0).cast("float"), dimension)
    backlinks = edges.groupBy("dst").agg(F.count("*").alias("backlinks"))
    targets = materialize(
        notes.select(
            F.col("id").alias("dst"), parent_folder(F.col("file_path")).alias("folder")
        )
        .join(backlinks, "dst", "left")
        .fillna({"backlinks": 0})
        .join(vectors.selectExpr("note_id AS dst", "embedding"), "dst", "left")
        .withColumn("embedding", F.coalesce("embedding", zero_vector))
    )
    source_ids = edges.select("src").distinct()
    sources = targets.selectExpr("dst AS src", "folder", "embedding AS vector")
    sources = materialize(sources.join(source_ids, "src", "left_semi"))
    checkpoint = IterationCheckpoint()
    candidates = checkpoint.advance(
        _generate_candidates(sources, targets, edges, vectors, config, dimension),
        mixed=F.min("linked") < F.max("linked"),
    )
    # Fall back to equal weights unless there are both linked and unlinked examples.
    weights = (
        _learn(candidates)
        if checkpoint.measures["mixed"]
        else dict.fromkeys(_FEATURES, 1.0)
    )
    unlinked = candidates.filter(F.col("linked") == 0)
    # A candidate may also be ranked by its baseline score, unless its signals would lower it.
    penalized = unlinked.filter(_weighted_sum(_SIGNS, weights) < 0)
    excluded = edges.select("src", "dst").union(penalized.select("src", "dst"))
    score = F.round(_weighted_sum(_FEATURES, weights), SCORE_DECIMALS)
    scored = unlinked.select(
        "src", "dst", "popularity", score.alias("score")
    ).unionByName(
        _top_by_baseline_score(sources, targets, excluded, weights, count, dimension)
    )
    order = [F.desc("score"), F.desc("popularity"), "dst"]
    deduplicated = (
        top_n_per_group(scored, ["src"], order, _SCORES_PER_PAIR * count)
        .groupBy("src", "dst", "popularity")
        .agg(F.max("score").alias("score"))
    )
    suggestions = top_n_per_group(deduplicated, ["src"], order, count)
    return suggestions.selectExpr("src AS note_id", "rank", "dst AS suggested_id")


def _weighted_sum(features: tuple[str, ...], weights: dict[str, float]) -> Column:
    return sum(F.col(name) * weights[name] for name in features)


def _top_by_baseline_score(
    sources: DataFrame,
    targets: DataFrame,
    excluded: DataFrame,
    weights: dict[str, float],
    count: int,
    dimension: int,
) -> DataFrame:
    """Return the top `count` targets per source note, omitting self-links and `excluded` pairs.

    Cosine and popularity combine into one inner product, which can be bounded per ball. The
    same-folder gain isn't part of that bound, so a pruned search also runs within each folder.
    """
    queries = _shard_queries(sources, excluded).withColumnRenamed(
        "folder", "own_folder"
    )
    queries = queries.withColumn("limit", F.lit(count))
    queries = materialize(queries.withColumn("vector", F.array_append("vector", 1.0)))

    def augment_targets(gain: float) -> DataFrame:
        weighted = F.transform("embedding", lambda value: weights["cosine"] * value)
        bias = weights["popularity"] * F.log1p("backlinks") + gain
        augmented = {"embedding": F.array_append(weighted, bias)}
        return targets.withColumns(
            {**augmented, "obscurity": -F.col("backlinks"), "lot": _target_hash()}
        )

    def search(batch: PrunedBatch, rows: DataFrame, gain: float) -> DataFrame:
        ranking = Ranking(
            partial(_make_feature_scorer, folder_gain=gain), ties=("obscurity", "dst")
        )
        matches = batch.nearest(rows, count, ranking)
        return matches.selectExpr(
            "src", "dst", "log1p(backlinks) AS popularity", "score"
        )

    global_batch = PrunedBatch(queries, dimension + 1, INNER_PRODUCT)
    gain = weights["same_folder"]
    matches = search(global_batch, augment_targets(0.0), gain)
    if gain <= 0 or not global_batch.prunes(targets):
        return matches
    folder_queries = queries.withColumn("root", F.md5("own_folder"))
    folder_targets = augment_targets(gain).withColumn("root", F.md5("folder"))
    return matches.union(
        search(
            PrunedBatch(folder_queries, dimension + 1, INNER_PRODUCT),
            folder_targets,
            0.0,
        )
    )


def _target_hash() -> Column:
    return F.xxhash64("dst")


def _shard_queries(sources: DataFrame, excluded: DataFrame) -> DataFrame:
    """Build one query per source note and shard, with shard index `share` out of `shares`.

    Targets are hash-partitioned across the shards, and each shard lists only its own exclusions.
    No row holds all of a hub's links, and every target is still scored in exactly one shard.
    """
    excluded = excluded.union(sources.select("src", "src"))
    num_shards = F.ceil(F.count("*") / LISTED_LINKS.get(sources.sparkSession)).alias(
        "shares"
    )
    hubs = materialize(excluded.groupBy("src").agg(num_shards).filter("shares > 1"))
    exclusion_lists = (
        lookup(excluded, hubs, "src", "left")
        .fillna({"shares": 1})
        .groupBy("src", F.pmod(_target_hash(), "shares").alias("share"))
        .agg(F.collect_list("dst").alias("skipped"))
    )
    return (
        sources.join(hubs, "src", "left")
        .fillna({"shares": 1})
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .join(exclusion_lists, ["src", "share"], "left")
        .withColumn("skipped", F.coalesce("skipped", F.array()))
        .withColumn("query_id", F.concat_ws(":", "share", "src"))
    )


def _make_feature_scorer(
    queries: pa.Table, rows: pa.Table, folder_gain: float
) -> Scorer:
    embeddings = to_matrix(rows["embedding"])
    folders, query_folders = (
        np.asarray(pc.index_in(names, rows["folder"]).fill_null(-1))
        for names in (rows["folder"], queries["own_folder"])
    )
    id_lists = queries["skipped"].combine_chunks()
    excluded = pa.ListArray.from_arrays(
        id_lists.offsets, pc.index_in(id_lists.values, rows["dst"])
    )
    hashes, shard_ids, num_shards = map(
        np.asarray, (rows["lot"], queries["share"], queries["shares"])
    )

    def score(query_idx: np.ndarray) -> np.ndarray:
        scores = to_matrix(queries["vector"].take(query_idx)) @ embeddings.T
        np.add(
            scores,
            folder_gain,
            out=scores,
            where=query_folders[query_idx, None] == folders,
        )
        batch_excluded = excluded.take(query_idx)
        col_idx = batch_excluded.flatten()
        row_idx = batch_excluded.value_parent_indices().filter(col_idx.is_valid())
        scores[np.asarray(row_idx), np.asarray(col_idx.drop_null())] = -np.inf
        for i in np.flatnonzero(num_shards[query_idx] > 1):
            scores[i, hashes % num_shards[query_idx[i]] != shard_ids[query_idx[i]]] = (
                -np.inf
            )
        return scores

    return score


def _generate_candidates(
    sources: DataFrame,
    targets: DataFrame,
    edges: DataFrame,
    vectors: DataFrame,
    config: CandidateConfig,
    dimension: int,
) -> DataFrame:
    """Generate candidate (`src`, `dst`) pairs with their features and a `linked` label.

    Each candidate set computes its features where both vectors are already available, so only
    pairs derived from an edge are shuffled with a vector.
    """

    def with_features(pairs: DataFrame, signal_expr: str) -> DataFrame:
        if "cosine" not in pairs.columns:
            pairs = pairs.withColumn("cosine", dot(F.col("vector"), F.col("embedding")))
        same_folder = "double(folder = own_folder) AS same_folder"
        return pairs.selectExpr(
            "src", "dst", "cosine", same_folder, "backlinks", signal_expr
        )

    src_notes = sources.withColumnRenamed("folder", "own_folder")
    queries = sources.filter(is_nonzero_vector(F.col("vector"), dimension))
    queries = queries.selectExpr("src AS note_id", "vector AS embedding")
    similar = materialize(
        find_similar_notes(queries, vectors, config.similar, dimension, config.reach)
        .selectExpr(
            "note_id AS src", "related_id AS dst", "rank", "exact_cosine AS cosine"
        )
        .join(src_notes.drop("vector"), "src")
    )
    backlinks = edges.selectExpr("dst AS src", "src AS dst")
    popularity_order = [F.desc("backlinks"), "dst"]
    count = config.leaders
    top_in_folder = top_n_per_group(targets, ["folder"], popularity_order, count)
    folder_pairs = lookup(
        src_notes.withColumn("folder", F.col("own_folder")), top_in_folder, "folder"
    )
    top_rows = targets.orderBy(*popularity_order).limit(count).collect()
    top_json = json.dumps(
        [{**row.asDict(), "rank": rank} for rank, row in enumerate(top_rows, 1)]
    )
    top_in_vault = F.inline(
        F.from_json(F.lit(top_json), ArrayType(top_in_folder.schema))
    )
    pair_dfs = [
        with_features(
            lookup(similar, targets.drop("embedding"), "dst"), "1 / rank AS nearness"
        ),
        with_features(
            lookup(lookup(backlinks, src_notes, "src"), targets, "dst", like=backlinks),
            "1D AS links_back",
        ),
        with_features(folder_pairs, "1 / rank AS leads_folder"),
        with_features(src_notes.select("*", top_in_vault), "1 / rank AS leads_vault"),
        edges.withColumn("linked", F.lit(1.0)),
    ]
    agg_cols = (*_SIGNS, "linked", "cosine", "same_folder", "backlinks")
    # Exclude the link being predicted from its target's popularity to avoid label leakage.
    return (
        union_by_name(pair_dfs)
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(*[F.max(name).alias(name) for name in agg_cols])
        .dropna(how="all", subset=list(_SIGNS))
        .fillna(0.0, [*_SIGNS, "linked"])
        .withColumn("popularity", F.log1p(F.col("backlinks") - F.col("linked")))
        .drop("backlinks")
    )


def _learn(candidates: DataFrame) -> dict[str, float]:
    examples = candidates.select(
        array_to_vector(F.array(*_FEATURES)).alias("features"), "linked"
    )
    model = LinearRegression(labelCol="linked", regParam=1e-4, solver="normal").fit(
        examples
    )
    weights = [
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in model.coefficients.toArray()
    ]
    return dict(zip(_FEATURES, weights))
