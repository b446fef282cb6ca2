"""Column expressions for note paths, which are '/'-separated and relative to the vault root."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from noteloom.functions.arrays import bind

NOTE_SUFFIX = ".md"
ROOT_LABEL = "(root)"

# The literal prefix of a folder filter, up to its first wildcard or backslash.
FOLDER_LITERAL_PATTERN = r"^[^%_\\]*"
# In a folder filter a backslash may escape any character. Spark's LIKE allows it only before
# a wildcard or another backslash, so it is dropped elsewhere.
REDUNDANT_ESCAPE_PATTERN = r"(?s)(\\[\\%_])|\\(.)"


def is_note(path: Column) -> Column:
    return path.endswith(NOTE_SUFFIX)


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def note_name(path: Column) -> Column:
    """Return the filename without its '.md' extension. The name '.md' is returned unchanged."""
    return F.regexp_replace(base_name(path), r"(?s)(?<=.)\.md\z", "")


def depth(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def directories(path: Column) -> Column:
    return F.slice(F.split(path, "/"), 1, depth(path))


def folder_at(path: Column, level: Column) -> Column:
    """Return the first `level` directories with a trailing '/', or an empty string for level 0."""
    return F.when(level > 0, F.concat(_path_prefix(path, level), F.lit("/"))).otherwise(
        ""
    )


def _path_prefix(path: Column, num_segments: Column) -> Column:
    return F.call_function("substring_index", path, F.lit("/"), num_segments)


def parent_folder(path: Column) -> Column:
    return folder_at(path, depth(path))


def top_folder(path: Column, root_label: str | None = ROOT_LABEL) -> Column:
    """Return the top-level directory, or `root_label` for a file in the vault root."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1)).otherwise(
        F.lit(root_label)
    )


def directory_levels(path: Column) -> Column:
    """Map 'level_1', 'level_2' and so on to directory names. Root files have a null 'level_1'."""
    return bind(
        directories(path),
        lambda names: F.map_from_entries(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(names), F.lit(1))),
                lambda level: F.struct(
                    F.concat(F.lit("level_"), level.cast("string")),
                    F.get(names, level - 1),
                ),
            )
        ),
    )


def parse_path(path: Column) -> Column:
    """Parse a path into a struct of `directories`, `filename`, `depth` and `directory_levels`."""
    return F.struct(
        directories(path).alias("directories"),
        note_name(path).alias("filename"),
        depth(path).alias("depth"),
        directory_levels(path).alias("directory_levels"),
    )


def folder_pattern(folder: Column) -> Column:
    """Build a LIKE pattern for paths that start with `folder`, treating % and _ as wildcards."""
    pattern = F.concat(F.coalesce(folder, F.lit("")), F.lit("%"))
    return F.regexp_replace(pattern, REDUNDANT_ESCAPE_PATTERN, "$1$2")
