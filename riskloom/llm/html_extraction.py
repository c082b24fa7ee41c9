"""Extract the main text of web pages by DOM scoring. Runs per page, so no shuffle is needed.

Paragraphs are scored by length and comma count, penalized for link density, and their scores
propagate to their ancestors. The article is the highest-scoring container after discounting for
its link density, together with any siblings that continue its content.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import map_texts
from riskloom.llm.kernels.tree_scoring import main_text
from riskloom.llm.kernels.words import decode_texts


def extract_article_text(html: Column) -> Column:
    """Extract the article text from a full HTML page, stripping markup and boilerplate.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements
    and user comments. Character references are decoded, whitespace within a block is collapsed to
    one space, and blocks are joined in document order with a blank line. Two line breaks also end
    a block.

    Null, empty and boilerplate-only pages return an empty string. Malformed markup and arbitrarily
    deep nesting are tolerated. If containers tie on score, the first is selected.
    """
    return map_texts(_extract_article_batch, "string", html)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text`` and ``n_chars``, keeping all rows, including duplicates.

    Existing ``text`` and ``n_chars`` columns are overwritten; all other columns are preserved.
    """
    extracted = pages.withColumn("text", extract_article_text(F.col("html"))).drop(
        "html"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _extract_article_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, decode_texts(pages)), pa.string())
