"""Extract text from flat, browser-serialized HTML tables (lower-case tags, double-quoted attributes).

Nested tables and spanning cells are not supported.
"""

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG_END = r'(?:[^>"]++|"[^"]*+")*+>'
_NOT_CONTENT = r"(?s)<(?:!--.*?(?:-->|\z)|(script|style)[\s>].*?(?:</\1>|\z))"
_NON_ROW_OR_CELL_TAG = rf"<(?!t[rdh][\s>])[/a-zA-Z]{_TAG_END}"
_ROW = rf"<tr{_TAG_END}((?:[^<]++|<(?!tr[\s>]))*+)"
_CELL = rf"<t[dh]{_TAG_END}((?:[^<]++|<(?!t[dh][\s>]))*+)"
_WHITE_SPACE = r"(?U)\s+"
_ENTITY_OR_TEXT = r"&#?[0-9A-Za-z]+;|[^&]+|&"

_NAMED_ENTITIES = json.dumps(
    {f"&{name}": text for name, text in html5.items() if name.endswith(";")}
)


def after_table_tag(html: Column, table_class: str) -> Column:
    """Return the HTML after the first ``<table>`` tag with exactly this class, or null if there is none.

    Comments, scripts and styles are stripped first, so markup inside them is ignored.
    """
    tag_pattern = (
        rf'<table(?=\s)(?:[^>"]|"[^"]*+")*?\sclass="{re.escape(table_class)}"{_TAG_END}'
    )
    return F.get(F.split(F.regexp_replace(html, _NOT_CONTENT, ""), tag_pattern, 2), 1)


def until_table_end(markup: Column) -> Column:
    """Return the content before ``</table>``, or null if the table is unclosed or another table starts first."""
    content = F.substring_index(markup, "</table>", 1)
    return F.when(markup.contains("</table>") & ~content.contains("<table"), content)


def extract_table_rows(content: Column) -> Column:
    """Extract a table's rows, keeping only their text and opening cell tags."""
    stripped = F.regexp_replace(content, _NON_ROW_OR_CELL_TAG, "")
    normalized = F.regexp_replace(
        F.replace(stripped, F.lit("&nbsp;"), F.lit(" ")), _WHITE_SPACE, " "
    )
    return F.regexp_extract_all(normalized, F.lit(_ROW), 1)


def is_header_row(row: Column) -> Column:
    """Check whether a row from ``extract_table_rows`` contains header cells."""
    return row.contains("<th")


def row_cells(row: Column) -> Column:
    """Extract cell text from an ``extract_table_rows`` row, decoding entities and normalizing whitespace."""

    def clean_cell(cell: Column) -> Column:
        decoded = F.regexp_replace(decode_entities(cell), _WHITE_SPACE, " ")
        return F.trim(F.when(cell.contains("&"), decoded).otherwise(cell))

    return F.transform(F.regexp_extract_all(row, F.lit(_CELL), 1), clean_cell)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities once: ``&amp;lt;`` becomes ``&lt;``. Unknown entities are preserved."""
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string, string>")

    def decode_token(token: Column) -> Column:
        character = F.when(token.startswith("&#"), _decode_numeric_entity(token)).when(
            token.startswith("&"), F.try_element_at(entity_map, token)
        )
        return F.coalesce(character, token)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT), 0), decode_token
        ),
        "",
    )


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = F.regexp_extract(entity, "^&#([0-9]+);", 1)
    hexadecimal = F.conv(
        F.regexp_extract(entity, "^&#[xX]0*([0-9A-Fa-f]{1,6});", 1), 16, 10
    )
    code_point = F.coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    return F.when(
        is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
