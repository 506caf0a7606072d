"""Column expressions that extract components of slash-separated relative paths."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, substring_index, when


def get_parent_dir(path: Column | str) -> Column:
    """Return everything before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def get_file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def get_top_level_dir(path: Column | str) -> Column:
    """Return the top-level directory, which identifies the delivery."""
    return substring_index(path, "/", 1)


def get_extension(path: Column | str) -> Column:
    """Return the lowercase file extension, or null if the file name has no dot."""
    file_name = get_file_name(path)
    return when(file_name.contains("."), lower(substring_index(file_name, ".", -1)))
