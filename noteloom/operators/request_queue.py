"""Process queued lookup, inspect, relink and delete requests as if they ran sequentially.

Requests are not executed individually. Each gets a sequence number (`turn`), and every note, title
and edge gets a validity interval over those numbers. A note is removed by its first delete, and
its title then resolves to the next note with that title. An edge is valid until its source is
relinked or either endpoint is deleted. Counts at any turn are running totals over the interval
boundaries, so the number of joins is independent of the queue length.
"""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noteloom.functions.text import trim
from noteloom.operators import links
from noteloom.operators.frames import union_by_name
from noteloom.operators.note_store import NoteStore
from noteloom.operators.rejects import REASON_COLUMN
from noteloom.scaling.scratch import materialize
from noteloom.scaling.skew import lookup
from noteloom.scaling.timelines import running_totals, asof_join_forward
from noteloom.schemas import RELATIONSHIPS

BY_TITLE = ("lookup", "relink")
BY_ID = ("inspect", "delete")

_ALWAYS, _NEVER = -1, 1 << 60
_EDGE_COLUMNS = ("id", "start_node_id", "end_node_id")


class RequestQueue:
    """A batch of `requests` run against a `store`, ordered by `requested_at` and `request_id`."""

    def __init__(self, store: NoteStore, requests: DataFrame) -> None:
        ordered = requests.dropDuplicates(["request_id"]).orderBy(
            "requested_at", "request_id"
        )
        self._store = store
        self._requests = materialize(
            ordered.withColumn("turn", F.monotonically_increasing_id())
        )

    @cached_property
    def picks(self) -> DataFrame:
        """Each request with its `turn` and resolved `note_id`, or a reject reason if unresolved."""
        kind = F.col("request_kind")
        columns = ["request_id", "request_kind", "section_type", "turn"]
        by_id = lookup(self._requests.filter(kind.isin(*BY_ID)), self._named, "note_id")
        title_requests = self._requests.filter(kind.isin(*BY_TITLE)).select(
            "request_id",
            F.lower(trim(F.col("title"))).alias("title_key"),
            F.expr("turn AS moment"),
        )
        intervals = self._reigns(title_requests).withColumnRenamed("until", "moment")
        by_title = asof_join_forward(title_requests, intervals, "title_key").select(
            "request_id", "next.owner.id"
        )
        resolved = (
            by_id.filter("turn <= death")
            .select("request_id", "note_id")
            .union(by_title)
        )
        reason = F.when(~kind.isin(*BY_TITLE, *BY_ID), "unknown_kind")
        requests = self._requests.select(columns).join(resolved, "request_id", "left")
        return materialize(
            requests.withColumn(
                REASON_COLUMN, reason.when(F.isnull("note_id"), "no_note")
            )
        )

    def answers(self) -> DataFrame:
        """Return each request's note with `sections`, `links_out` and `links_in` as of its turn.

        Counts are taken after a relink but before a delete. Each turn therefore has two logical
        timestamps (`moment`): deletes read at the first, and edge changes apply at the second.
        """
        edges = union_by_name([self._stored_edges, self._rebuilt_edges])
        changes = edges.selectExpr("*", "stack(2, born, 1, died, -1) AS (turn, step)")
        outgoing = changes.selectExpr(
            "start_node_id AS note_id", "turn", "step AS links_out"
        )
        incoming = changes.selectExpr(
            "end_node_id AS note_id", "turn", "step AS links_in"
        )
        deltas = (
            union_by_name([outgoing, incoming])
            .filter(F.col("note_id").isNotNull() & (F.col("turn") < _NEVER))
            .groupBy("note_id", (2 * F.col("turn") + 1).alias("moment"))
            .agg(
                F.sum("links_out").alias("links_out"),
                F.sum("links_in").alias("links_in"),
            )
        )
        resolved = self.picks.dropna(subset="note_id")
        reads = resolved.withColumn(
            "moment", F.expr("2 * turn + int(request_kind <> 'delete')")
        )
        link_counts = running_totals(
            union_by_name([reads, deltas]), "note_id", ["links_out", "links_in"]
        )
        responses = self._with_sections(link_counts.dropna(subset="request_id"))
        unresolved = self.picks.filter(F.isnull("note_id"))
        columns = ["request_id", "note_id", "sections", "links_out", "links_in"]
        return union_by_name([responses, unresolved]).select(columns)

    def deleted_notes(self) -> DataFrame:
        """Return the `note_id`, `file_path` and deletion turn (`death`) of each deleted note."""
        return self._named.filter(F.col("death") < _NEVER)

    def removed_edges(self) -> DataFrame:
        """Return the `id` of each stored edge that the queue removes."""
        return self._stored_edges.filter(F.col("died") < _NEVER).select("id")

    def added_edges(self, run_time: datetime) -> DataFrame:
        """Return the rebuilt edges that are still valid after the last request."""
        active_edges = self._rebuilt_edges.filter(F.col("died") == _NEVER)
        return links.as_edges(active_edges, run_time).select(*RELATIONSHIPS.columns)

    @cached_property
    def _named(self) -> DataFrame:
        """The existing notes that requests reference by id, with their deletion turn (`death`)."""
        deletion_turn = F.min(
            F.when(F.col("request_kind") == "delete", F.col("turn")).otherwise(_NEVER)
        )
        by_id = self._requests.filter(F.col("request_kind").isin(*BY_ID))
        deletions = by_id.groupBy("note_id").agg(deletion_turn.alias("death"))
        existing = self._store.names_of(by_id.select("note_id"))
        return materialize(
            existing.withColumnRenamed("id", "note_id").join(deletions, "note_id")
        )

    def _reigns(self, titles: DataFrame) -> DataFrame:
        """Return the ownership intervals (`owner`, `since`, `until`) of each `title_key`.

        The last interval is open-ended, and its owner's note fields are null if all candidates are
        deleted. Surviving notes are aggregated to the first one, so only deleted notes are sorted.
        """
        keys = titles.select("title_key").dropna().distinct()
        deletions = self.deleted_notes().selectExpr("note_id AS id", "death AS until")
        candidates = self._store.claims_to(keys).join(deletions, "id", "left")
        candidate = F.struct(
            F.isnull("file_path").alias("vacant"), "file_path", "id", "title"
        )
        window = Window.partitionBy("title_key").orderBy("owner")
        valid_from = F.max("until").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return materialize(
            union_by_name([candidates.withColumn("title_key", F.lower("title")), keys])
            .groupBy("title_key", F.coalesce("until", F.lit(_NEVER)).alias("until"))
            .agg(F.min(candidate).alias("owner"))
            .withColumn("since", F.coalesce(valid_from, F.lit(_ALWAYS)))
            .filter(F.col("until") > F.col("since"))
        )

    @cached_property
    def _stored_edges(self) -> DataFrame:
        """The stored edges incident to resolved notes, with validity intervals (`born`, `died`)."""
        note_ids = self.picks.select("note_id")
        outgoing = self._store.edges_from(note_ids)
        incoming = self._store.ends_at(note_ids)
        edges = (
            outgoing.select(*_EDGE_COLUMNS)
            .union(incoming.select(*_EDGE_COLUMNS))
            .distinct()
        )
        mutations = self.picks.filter(F.col("request_kind").isin("relink", "delete"))
        source_changes = (
            mutations.groupBy("note_id")
            .agg(F.min("turn"))
            .toDF("start_node_id", "unlinked")
        )
        target_deletions = self.deleted_notes().selectExpr(
            "note_id AS end_node_id", "death"
        )
        joined = lookup(
            lookup(edges, source_changes, "start_node_id", "left"),
            target_deletions,
            "end_node_id",
            "left",
        )
        validity_exprs = (
            f"{_ALWAYS}L AS born",
            f"least(unlinked, death, {_NEVER}) AS died",
        )
        return materialize(joined.selectExpr(*_EDGE_COLUMNS, *validity_exprs))

    @cached_property
    def _rebuilt_edges(self) -> DataFrame:
        """The edges created by relinks, with validity intervals as in `_stored_edges`.

        A repeated relink changes a link only if its target title has a new owner. Each link
        therefore has one edge per ownership interval, created by the first relink in that interval.
        """
        relinks = self.picks.filter("request_kind = 'relink' AND note_id IS NOT NULL")
        note_links = links.find_links(
            self._store.notes_with_ids(relinks.select("note_id"))
        )
        note_links = materialize(note_links.withColumn("title_key", F.lower("target")))
        candidates = lookup(note_links, self._reigns(note_links), "title_key")
        relink_turns = relinks.selectExpr("note_id AS start_node_id", "turn AS moment")
        edges = asof_join_forward(
            candidates.withColumnRenamed("since", "moment"),
            relink_turns,
            "start_node_id",
        )
        source_deletions = self.deleted_notes().selectExpr(
            "note_id AS start_node_id", "death"
        )
        joined = lookup(
            edges.filter("next.moment < until"),
            source_deletions,
            "start_node_id",
            "left",
            note_links,
        )
        return materialize(
            joined.selectExpr(
                *(
                    "start_node_id",
                    "start_node_title",
                    "match_start",
                    "context",
                    "section",
                ),
                "owner.id AS end_node_id",
                "coalesce(owner.title, target) AS end_node_title",
                "next.moment AS born",
                "least(until, death) AS died",
            )
        )

    def _with_sections(self, requests: DataFrame) -> DataFrame:
        """Add section counts. Only deleting a note changes them, so no history is needed."""
        join_key = F.to_json(F.array("note_id", "section_type"))
        sections = self._store.sections_of(self.picks.select("note_id"))
        type_rollup = "explode(array_distinct(array(type, NULL))) AS section_type"
        counts = (
            sections.selectExpr("note_id", type_rollup)
            .groupBy(join_key.alias("asked"))
            .count()
        )
        keyed_requests, skew_reference = (
            df.withColumn("asked", join_key) for df in (requests, self.picks)
        )
        joined = lookup(keyed_requests, counts, "asked", "left", skew_reference)
        return joined.withColumn("sections", F.zeroifnull("count"))
