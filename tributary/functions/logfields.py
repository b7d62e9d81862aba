"""Column expressions that pull fields out of crawler log lines.

All of them are built-in Spark expressions (no Python UDF), so parsing runs
inside whole-stage code generation right after the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Worker tag that precedes the client number in a log header.
DEFAULT_PREFIX = "crawler-"
# Base of the API whose repository URLs the parser builds.
DEFAULT_API_BASE = "https://api.codeforge.test"

# Characters stripped from both ends of a raw line: space, tab, CR, LF.
EDGE_SPACE = " \t\r\n"


def _lit(s: str) -> Column:
    return F.lit(s)


def clean_line(value: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Strip the line and rewrite its separators so that ', ' splits it.

    Deletes every ``prefix``, turns ' -- ' into ', ' and '.rb:' into ',';
    each rewrite applies to the whole line, message included.
    """
    v = F.btrim(value, F.lit(EDGE_SPACE))
    if prefix:
        v = F.replace(v, _lit(prefix), _lit(""))
    v = F.replace(v, _lit(" -- "), _lit(", "))
    return F.replace(v, _lit(".rb:"), _lit(","))


def split_parts(cleaned: Column) -> Column:
    """At most five parts split on ', '; the fifth keeps any further ', '."""
    return F.split(cleaned, ", ", 5)


def first_word(text: Column) -> Column:
    """The first white-space-separated word, or NULL when there is none."""
    w = F.regexp_extract(text, r"\A\s*(\S+)", 1)
    return F.when(w != "", w)


def last_word(text: Column) -> Column:
    """The last white-space-separated word, or NULL when there is none.

    Trailing white space is cut first, then the text is split on white
    space; both steps are linear in the text length.
    """
    w = F.element_at(F.split(F.regexp_replace(text, r"\s+\z", ""), r"\s+"), -1)
    return F.when(w != "", w)


def text_after(text: Column, marker: str) -> Column:
    """Text after the first ``marker``; NULL when the marker is absent."""
    pos = F.instr(text, marker)
    return F.when(pos > 0, text.substr(pos + F.lit(len(marker)), F.length(text) + F.lit(1)))


def request_status(stage: Column, message: Column) -> Column:
    """First word of the message on API client lines, else NULL."""
    return F.when(stage == "api_client", first_word(message))


def api_url(status: Column, message: Column) -> Column:
    """Requested URL trimmed to six slash-separated pieces.

    Only for 'Successful' and 'Failed' lines. Takes the text after 'URL: ',
    keeps the first six '/'-separated pieces, drops the last kept piece's
    query from its first '?', and finally cuts at the first ','.
    """
    after = text_after(message, "URL: ")
    six = F.substring_index(after, "/", 6)
    no_query = F.regexp_replace(six, r"\?[^/]*\z", "")
    url = F.substring_index(no_query, ",", 1)
    return F.when(status.isin("Successful", "Failed"), url)


def access_key(status: Column, message: Column) -> Column:
    """Key after 'Access: ' up to the next ',' on 'Failed' lines, else NULL."""
    key = F.substring_index(text_after(message, "Access: "), ",", 1)
    return F.when(status == "Failed", key)


def mentioned_repo_url(stage: Column, message: Column,
                       api_base: str = DEFAULT_API_BASE) -> Column:
    """API URL of the repository that a non-API message names as owner/name.

    Needs one or two '/' in the message and no 'User with email'. The owner
    is the last word before the first '/', the name the first word after it,
    cut before '->'. NULL when either is empty.
    """
    n_slash = F.length(message) - F.length(F.replace(message, _lit("/"), _lit("")))
    pieces = F.split(message, "/")
    owner = last_word(F.get(pieces, 0))
    name = F.substring_index(first_word(F.get(pieces, 1)), "->", 1)
    eligible = ((stage != "api_client") & n_slash.between(1, 2)
                & ~message.contains("User with email") & (name != ""))
    return F.when(eligible, F.concat(_lit(api_base.rstrip("/") + "/repos/"), owner, _lit("/"), name))
