"""SQL expressions that rewrite JSON text to fit within Spark's parser limits.

The parser fails on 1,000 levels of nesting, a 1,000-digit number or a 50,000-character key, even in fields
that are never read. The rewritten text avoids all three and is valid if and only if the original is.
"""

from __future__ import annotations

import secrets

from motionsift.functions.sql import let

# Randomly generated so that internal keys cannot collide with payload keys.
SENTINEL_KEY = f"k{secrets.token_hex(8)}"
# Matches a JSON string token. An unterminated string matches to the end of the input, which keeps scans linear.
JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.?)*+"?'
MIN_OVER_LIMIT_LENGTH = 900

_LONG_KEY_BYTES = 40_000
_NESTING_SPLIT_DEPTH = 500


def _shorten_long_tokens(json_expr: str) -> str:
    """Round long numbers to doubles and move each long key into the value of a sentinel member inserted before it."""
    tokens = rf"""regexp_extract_all({json_expr}, r'(?s){JSON_STRING_PATTERN}(?:\s*+:)?|[-+.\w]++|[^"\w+.-]++', 0)"""
    return rf"""array_join(transform({tokens}, token -> CASE
        WHEN octet_length(token) < {MIN_OVER_LIMIT_LENGTH} THEN token
        WHEN token RLIKE r'^-?(0|[1-9]\d*+)(\.\d++)?([eE][-+]?\d++)?\z'
            THEN replace(string(double(token)), 'Infinity', '1e999')
        WHEN octet_length(token) > {_LONG_KEY_BYTES} AND startswith(token, '"') AND endswith(token, ':')
            THEN concat('"{SENTINEL_KEY}key":', left(token, length(token) - 1), ',"{SENTINEL_KEY}value":')
        ELSE token END), '')"""


def _split_deep_nesting(json_expr: str) -> str:
    """Split JSON every ``_NESTING_SPLIT_DEPTH`` levels into the outer value and comma-separated inner subtrees.

    The text is split before every bracket. A bracket's depth is derived from its index among all brackets and among
    opening or closing brackets alone, so sorting by depth bucket removes the need for a stack.
    """
    segments = rf"""regexp_extract_all({json_expr}, r'(?s)[\[\]{{}}](?:{JSON_STRING_PATTERN}|[^"\[\]{{}}]++)*+', 0)"""
    indexed_segments = f"transform({segments}, (piece, place) -> struct(piece, place, left(piece, 1) IN ('[', '{{') AS opens))"

    def build_segment(depth: str, text: str) -> str:
        return f"named_struct('band', floor(({depth}) / {_NESTING_SPLIT_DEPTH}), 'place', p.place, 'text', {text})"

    open_depth = "2 * n + 1 - p.place"
    close_depth = "p.place - 2 * n"
    opening = build_segment(
        open_depth,
        f"if(({open_depth}) % {_NESTING_SPLIT_DEPTH} = 0, ',' || p.piece, p.piece)",
    )
    boundary_segments = f"""array({build_segment(close_depth, "left(p.piece, 1)")}, {build_segment(f"{close_depth} - 1", "'[]' || substr(p.piece, 2)")})"""
    closing = f"if(({close_depth}) % {_NESTING_SPLIT_DEPTH} = 0, {boundary_segments}, array({build_segment(close_depth, 'p.piece')}))"
    sorted_segments = f"""sort_array(concat(
        transform(filter(pieces, p -> p.opens), (p, n) -> {opening}),
        flatten(transform(filter(pieces, p -> NOT p.opens), (p, n) -> {closing}))))"""
    outer, inner = (
        f"array_join(filter(parts, p -> p.band {comparison} 0).text, '')"
        for comparison in ("<=", ">")
    )
    return let(
        "parts",
        let("pieces", indexed_segments, sorted_segments),
        f"named_struct('outer', {outer}, 'inner', {inner})",
    )


def rewrite_within_limits(json_expr: str) -> str:
    """Shorten long tokens and truncate deep nesting; null if the input is too short to need it or found to be malformed."""
    is_inner_valid = """from_json(concat('{"parts":[0', cut.inner, ']}'), 'parts string').parts IS NOT NULL"""
    rewritten = let(
        "cut",
        _split_deep_nesting(_shorten_long_tokens(json_expr)),
        f"if({is_inner_valid}, cut.outer, NULL)",
    )
    has_outer_braces = rf"{json_expr} RLIKE r'(?s)\A[ \t\r\n]*+\{{.*\}}[ \t\r\n]*+\z'"
    return f"if(octet_length({json_expr}) >= {MIN_OVER_LIMIT_LENGTH} AND {has_outer_braces}, {rewritten}, NULL)"
