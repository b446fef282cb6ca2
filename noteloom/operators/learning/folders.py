"""Classifies notes into folders. The model is a table, so the vocabulary size is unbounded.

Each term votes for the one folder in which it is most over-represented, weighted by its excess
frequency. The predicted folder is the one with the highest total vote.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.functions.text import terms
from noteloom.scaling.scratch import IterationCheckpoint
from noteloom.scaling.sizes import spread
from noteloom.scaling.skew import HotKeys, lookup
from noteloom.schemas import TableSpec

FOLDER_MODEL = TableSpec(
    "folder_model", {"term": "string", "folder": "string", "weight": "bigint"}
)

# Sentinel term added to every note. Its zero-weight vote for the most common folder is the
# fallback when all other terms are out of vocabulary.
_PRIOR_TERM = ""
# Shrinks the weights of terms that appear in only a few notes.
_SMOOTHING = 2
# Weights are scaled to integers so their sums don't depend on row order.
_WEIGHT_SCALE = 1_000_000


def _with_terms(notes: DataFrame) -> DataFrame:
    tokens = terms(F.concat_ws("\n", "title", "content"))
    distinct_terms = F.explode(F.array_union(tokens, F.array(F.lit(_PRIOR_TERM))))
    return notes.withColumn("term", distinct_terms).drop("title", "content")


def train_folder_model(labeled_notes: DataFrame) -> DataFrame:
    """Train the model on notes with `folder`, `title` and `content` columns."""
    checkpoint = IterationCheckpoint()
    sizes = checkpoint.advance(
        labeled_notes.groupBy("folder").agg(F.count("*").alias("size")),
        total=F.sum("size"),
    )
    prior = F.col("size") / (checkpoint.measures["total"] or 1)
    texts = lookup(
        spread(labeled_notes.select("folder", "title", "content")), sizes, "folder"
    )
    term_counts = IterationCheckpoint().advance(
        _with_terms(texts).groupBy("term", "folder", "size").count()
    )
    doc_frequencies = term_counts.groupBy("term").agg(F.sum("count").alias("notes"))
    excess = (F.col("count") - F.col("notes") * prior) / (F.col("notes") + _SMOOTHING)
    weight = F.rint(excess * _WEIGHT_SCALE).cast("long").alias("weight")
    return (
        lookup(term_counts, doc_frequencies, "term")
        .groupBy("term")
        .agg(F.max(F.struct(weight, "size", "folder")).alias("vote"))
        .select("term", "vote.folder", "vote.weight")
    )


def suggest_folders(notes: DataFrame, model: DataFrame) -> DataFrame:
    """Predict a `suggested_folder` for each note `id`. An empty model yields no rows."""
    texts = spread(notes.select("id", "title", "content"))
    return (
        HotKeys.find(texts, "term", _with_terms)
        .join(_with_terms(texts), model)
        .groupBy("id", "folder")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("id")
        .agg(F.max_by("folder", F.struct("votes", "folder")).alias("suggested_folder"))
    )
