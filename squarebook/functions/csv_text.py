"""Split CSV lines into fields.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Each source file has its
own header, and malformed lines must be reported, so lines are split with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns run on the line with a comma appended, so every field is comma-terminated. Possessive quantifiers
# (*+, ++) keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_UNQUOTED = '[^,"]*+'
_WELL_FORMED = rf'\A(?:(?:"{_QUOTED_CONTENT}"|{_UNQUOTED}),)++\z'
# Matches one field, anchored at the end of the previous match. The only group captures its content, quoted or not.
_NEXT_FIELD = rf'\G"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED})"?,'


def split_fields(line: Column) -> Column:
    """Split ``line`` into fields and strip their enclosing quotes. Return null if the quoting is malformed.

    Doubled quotes stay escaped until a field is read with :func:`field_text`.
    """
    terminated_line = F.concat(line, F.lit(","))
    quoted_fields = F.regexp_extract_all(terminated_line, F.lit(_NEXT_FIELD))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(_WELL_FORMED), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field from :func:`split_fields`. Return null if the field is empty."""
    return F.replace(F.nullif(field, F.lit("")), F.lit('""'), F.lit('"'))
