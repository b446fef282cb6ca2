"""Repairs wiki links broken by changes to note titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.functions import markdown
from noteloom.operators.links import find_links, get_title_owners
from noteloom.scaling.scratch import materialize
from noteloom.scaling.skew import lookup


def repair_links(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `file_path`, repaired `content`, `links_repaired` and `links_left` per `after` note.

    A link is broken if it resolves in `before` but not in `after`. It is rewritten to the target
    note's new title, provided that title resolves to the same note; otherwise it is left unchanged.
    """
    links = find_links(after).withColumn("title_key", F.lower("target"))
    edit = F.when(F.isnotnull("title"), F.struct("match_start", "title"))
    repairs = (
        lookup(links, materialize(_find_removed_titles(before, after)), "title_key")
        .groupBy(F.col("start_node_id").alias("id"))
        .agg(
            F.sort_array(F.collect_list(edit)).alias("edits"),
            F.count("title").alias("links_repaired"),
            F.count_if(F.isnull("title")).alias("links_left"),
        )
    )
    content = markdown.retarget_links(F.col("content"), F.col("edits")).alias("content")
    notes = after.join(materialize(repairs), "id", "left")
    return notes.select("file_path", content, "links_repaired", "links_left").fillna(0)


def _find_removed_titles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each removed `title_key` and the `title`, if any, resolving to its former owner."""
    owners = get_title_owners(after)
    title = F.col("owner.title")
    parsed_targets = markdown.extract_link_targets(
        F.concat(F.lit("[["), title, F.lit("]]"))
    )
    linkable = owners.filter(parsed_targets == F.array(title)).select("owner.id", title)
    removed = get_title_owners(before).join(owners, "title_key", "left_anti")
    return (
        removed.select("title_key", "owner.id").join(linkable, "id", "left").drop("id")
    )
