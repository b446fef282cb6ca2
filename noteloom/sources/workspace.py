"""Resolves a job's input tables and manages the store for its output tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.scaling.scratch import materialize, scratch_path
from noteloom.scaling.sizes import fits_broadcast, estimate_input_bytes
from noteloom.scaling.skew import semi_join, anti_join
from noteloom.schemas import (
    NOTES,
    REJECTS,
    RELATIONSHIPS,
    SECTIONS,
    VAULT_FILES,
    TableSpec,
)
from noteloom.sources.folders import Folder
from noteloom.sources.layouts import PLAIN_LAYOUT
from noteloom.sources.tables import Table
from noteloom.sources.vault import Vault, open_folder, scan_vault


def input_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, missing_ok: bool = False
) -> DataFrame:
    """Read a stored table from `data_dir`, falling back to `NAME.parquet` in the same folder.

    With `missing_ok`, a missing table is returned as an empty DataFrame.
    """
    table = Table(spark, data_dir, spec)
    if not table.exists() and Folder(spark, input_path(data_dir, spec)).exists():
        return spark.read.schema(spec.ddl).parquet(input_path(data_dir, spec))
    if missing_ok or table.exists():
        return table.read()
    raise FileNotFoundError(f"there is no table {spec.name} in {data_dir}")


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, data_dir, spec) for spec in specs]


class Workspace:
    """A folder of input tables, and a store for the tables that jobs write.

    A table in the store takes precedence over the input of the same name, so jobs that share a
    `store_dir` see each other's output. Without one, the job gets its own scratch store.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.store_dir = store_dir or scratch_path(spark, "store")

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.store_dir, spec)

    def read(self, spec: TableSpec, missing_ok: bool = False) -> DataFrame:
        table = self.table(spec)
        if table.exists():
            return table.read()
        return read_table(self.spark, self.data_dir, spec, missing_ok)

    def stored(self, spec: TableSpec) -> Table | None:
        """Return the table that `read` resolves to, or None for a plain or missing input."""
        tables = (
            Table(self.spark, root, spec) for root in (self.store_dir, self.data_dir)
        )
        return next((table for table in tables if table.exists()), None)

    def adopt(self, spec: TableSpec) -> Table:
        """Return the store's table, initializing it from the input if it doesn't exist yet."""
        table = self.table(spec)
        if not table.exists():
            table.replace(self.read(spec, missing_ok=True))
        return table

    def fetch(self, spec: TableSpec, keys_df: DataFrame) -> DataFrame:
        """Look up rows by key, like `Table.fetch`. A plain input has no layout and is scanned."""
        table = self.stored(spec)
        return (
            table.fetch(keys_df)
            if table
            else PLAIN_LAYOUT.fetch(self.read(spec), 1, keys_df)
        )

    def in_buckets(self, spec: TableSpec, num_buckets: int) -> DataFrame:
        """Read a table into `num_buckets` buckets, avoiding a shuffle if it is stored that way."""
        table = self.stored(spec)
        if table and table.buckets() == num_buckets > 1:
            return table.read_laid_out()
        return spec.layout.deal(self.read(spec, missing_ok=True), num_buckets)

    def changes_since(
        self, spec: TableSpec, version: str
    ) -> tuple[DataFrame, DataFrame] | None:
        """Like `Table.changes_since`, but for a `version` returned by this workspace."""
        table = self.stored(spec)
        return table and table.changes_since(version.removeprefix(f"{table.path}/"))

    def version(self, spec: TableSpec) -> str:
        """Return a version string that changes whenever the result of `read` may have changed."""
        if table := self.stored(spec):
            return f"{table.path}/{table.version()}"
        source = Folder(self.spark, input_path(self.data_dir, spec))
        return (
            f"{source.modified_at()}/{estimate_input_bytes(self.read(spec))}"
            if source.exists()
            else ""
        )

    def open_vault(self, vault_dir: str | None) -> Vault:
        """Open the Markdown files under `vault_dir`, or else `vault_files`, for a single read."""
        if vault_dir:
            return open_folder(self.spark, vault_dir)
        files_df = self.read(VAULT_FILES)
        read_bucketed = partial(self.in_buckets, VAULT_FILES)
        return Vault(
            files_df.select("file_path"), estimate_input_bytes(files_df), read_bucketed
        )

    def read_vault(self, vault_dir: str | None, suffix: str = ".md") -> DataFrame:
        """Read the files under `vault_dir`, or else the `vault_files` table. The source must exist.

        A folder is read once and materialized. Files can change while a job runs, and a retried
        task must see the same data; Spark also needs the actual size to plan joins.
        """
        if vault_dir:
            return materialize(scan_vault(self.spark, vault_dir, suffix))
        return self.read(VAULT_FILES)

    def write(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table in the store and return the written rows."""
        return self.table(spec).replace(df)

    def write_edits(
        self, spec: TableSpec, df: DataFrame, is_edited: Column, edits_df: DataFrame
    ) -> DataFrame:
        """Like `write`, for a `df` that differs from the table only in rows matching `is_edited`.

        If `edits_df`, the source of those changes, is small enough to broadcast and the table is
        in the store, only the edited rows are upserted.
        """
        table = self.table(spec)
        if not (table.exists() and fits_broadcast(edits_df)):
            return table.replace(df)
        table.upsert(df.filter(is_edited))
        return df

    def write_owned(
        self, spec: TableSpec, owner_col: str, owners_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        """Replace all rows whose `owner_col` is among the distinct `owners_df` keys with `new_df`.

        Returns the full table, with the id of each retained row copied to `kept_id`. If `owners_df`
        is small enough to broadcast and the table is in the store, only those owners' rows are
        written.
        """
        existing_df = self.read(spec, missing_ok=True)
        table = self.table(spec)
        retained_df = anti_join(existing_df, owner_col, owners_df).withColumn(
            "kept_id", F.col("id")
        )
        if not (table.exists() and fits_broadcast(owners_df)):
            return table.replace(
                retained_df.unionByName(new_df, allowMissingColumns=True)
            )
        new_df = table.exchange(semi_join(existing_df, owner_col, owners_df), new_df)
        return retained_df.unionByName(new_df, allowMissingColumns=True)

    def write_removal(
        self,
        spec: TableSpec,
        retained_df: DataFrame,
        deleted_df: DataFrame,
        delete_triggers_df: DataFrame,
    ) -> None:
        """Delete the rows in `deleted_df` from a table, leaving `retained_df`.

        `delete_triggers_df` holds the records that caused the deletes. If it is small enough to
        broadcast and the table is in the store, only the deleted keys are written.
        """
        table = self.table(spec)
        if table.exists() and fits_broadcast(delete_triggers_df):
            table.exchange(deleted_df, retained_df.limit(0))
        else:
            table.replace(retained_df)

    def rejects(self, stage: str) -> Table:
        """Return the table of records rejected by a stage's latest run, with the reasons."""
        return self.table(REJECTS._replace(name=f"{stage}_rejects"))

    def register_views(self) -> None:
        """Register `notes`, `relationships` and `note_embeddings` as temporary SQL views."""
        for spec in (NOTES, RELATIONSHIPS, SECTIONS):
            self.read(spec, missing_ok=True).createOrReplaceTempView(spec.name)
