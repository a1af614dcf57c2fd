"""String expressions for splitting lines, parsing CSV fields and normalizing codes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

_LINE_END = r"\r?\n"
_FIRST_NONBLANK_LINE = r"\A(?:[ ]*+\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_QUOTED = r'(?s)\A".*"\z'


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Other values, including whitespace, are unchanged."""
    return when(text != "", text)


def canonical_code(code: Column | str) -> Column:
    """Normalize an id or code by trimming spaces and uppercasing ASCII letters."""
    return translate(trim(code), ascii_lowercase, ascii_uppercase)


def split_lines(text: Column | str) -> Column:
    """Split file contents on LF or CRLF line endings."""
    return split(text, _LINE_END)


def first_nonblank_line(text: Column | str) -> Column:
    """Return the first non-blank line, or null if there is none."""
    line = regexp_extract(text, _FIRST_NONBLANK_LINE, 1)
    return when(~is_blank(line), line)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, removing their enclosing double quotes."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.rlike(_QUOTED), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
