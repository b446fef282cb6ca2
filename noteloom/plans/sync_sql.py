"""Reference SQL for the outputs of the jobs in `sync`, except those that require YAML parsing."""

from noteloom.plans.common_sql import DECODED_FILES, SPACE, trim_whitespace

_TITLE_PATTERN = f"(?m)^#{SPACE}+(.+)$"
_FILENAME = r"regexp_replace(split_part(file_path, '/', -1), '(?s)(.)\.md$', '\1')"

NOTE_TITLES = f"""
    SELECT file_path,
        if(regexp_matches(content, '{_TITLE_PATTERN}'),
            {trim_whitespace(f"regexp_extract(content, '{_TITLE_PATTERN}', 1)")}, {_FILENAME}) AS title
    FROM ({DECODED_FILES})
    WHERE ends_with(file_path, '.md') AND NOT contains(content, chr(0))"""

PATH_METADATA = f"""
    SELECT file_path, directories, {_FILENAME} AS filename, len(directories)::INT AS depth,
        to_json(map_from_entries(list_transform(
            if(len(directories) = 0, [NULL], directories),
            lambda name, level: ('level_' || level, name)
        )))::VARCHAR AS directory_levels
    FROM (SELECT file_path, array_pop_back(split(file_path, '/')) AS directories FROM vault_files)
    WHERE ends_with(file_path, '.md')"""
