"""Extract the main text of web pages using site style trees.

The outlines of all pages on a host are merged into one tree. A node has high presentation
importance if its layout varies across pages, and high content importance if its phrases each appear
on few pages. Both scores are entropy-based and are aggregated bottom-up into a subtree's
importance. Low-importance subtrees are the site template and are removed from every page (Yi, Liu
and Li, "Eliminating Noisy Information in Web Pages for Data Mining", KDD 2003).

Entropy can't detect user comments, or any boilerplate on a single-page host. It is therefore
combined with markup hints, and a subtree marked up as a menu, ad or similar is treated as
unimportant.

The tree is a table built with plain aggregations, so even a large host is spread across all tasks.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from statistics import fmean
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trailmill.llm.arrays import chunk_text_batches
from trailmill.llm.corpus import get_block_bytes, materialise_step
from trailmill.llm.page_outline import CONTENT, FURNITURE, Box, Outline
from trailmill.operators.batches import iter_rows, to_batches
from trailmill.operators.joins import join_salted
from trailmill.sources.workspace import fits_broadcast

_PAGE_NODE_SCHEMA = (
    "site string, node long, parent long, label string, items array<long>"
)
_PAGE_NODE_ARROW_SCHEMA = pa.schema(
    {
        "site": pa.string(),
        "node": pa.int64(),
        "parent": pa.int64(),
        "label": pa.string(),
        "items": pa.list_(pa.int64()),
    }
)

_HOST_PATTERN = (
    r"^\s*+(?:[A-Za-z][\w+.-]*+://|//)?+(?:[^/?#]*@)?+(\[[^\]/]*+\]|[^/?#:\s]*+)"
)
_PHRASE_END_PATTERN = re.compile(r"[.!?|·•] ")

# Entropy saturates at this many pages, so that rotating ads are also treated as template.
_SATURATION_PAGES = 10

# Per-style decay of the weight given to a node's children relative to its own presentation.
_ATTENUATION = 0.9

# Above this count, siblings with the same label are treated as list items and share one node.
_MAX_NUMBERED_SIBLINGS = 6

# Weight of the markup prior as a page pseudo-count, inside and outside a declared article.
_PRIOR_PAGES = {True: 3.0, False: 0.25}

# A subtree with more than this fraction of a page's important text is never pruned entirely.
_DISPENSABLE_SHARE = 0.1


class _NodeStats(NamedTuple):
    """Statistics for a site tree node. The defaults describe a node unique to the current page."""

    n_pages: int = 1
    n_styles: int = 0
    presentation: float = 1.0
    content: float | None = 1.0


def site_style_trees(pages: DataFrame) -> DataFrame:
    """Build a style tree for each host and return the nodes that appear on at least two pages.

    Each row has ``site``, ``node``, ``parent``, ``label``, ``n_pages``, ``n_styles`` and two
    importance scores from 0 to 1: ``presentation`` and, for leaves, ``content``. Pages without a
    host or without text are skipped, and duplicate rows are each counted.
    """
    site_pages = _with_sites(pages).where("site != ''").select("site", "text")
    node_cols = ["site", "node", "parent", "label"]
    item_counts = (
        site_pages.mapInArrow(_extract_page_nodes, _PAGE_NODE_SCHEMA)
        .select(*node_cols, F.posexplode("items").alias("place", "item"))
        .groupBy(*node_cols, (F.col("place") == 0).alias("is_style"), "item")
        .count()
    )
    style_count = F.when(F.col("is_style"), F.col("count"))
    nodes = item_counts.groupBy(*node_cols).agg(
        F.sum(style_count).alias("n_pages"),
        F.count(style_count).alias("n_styles"),
        (
            F.log(F.sum(style_count))
            - F.sum(style_count * F.log(style_count)) / F.sum(style_count)
        ).alias("of_styles"),
        F.avg(F.when(~F.col("is_style"), _uniform_entropy(F.col("count")))).alias(
            "of_phrases"
        ),
    )
    max_entropy = _uniform_entropy(F.col("n_pages"))
    shared_nodes = nodes.where("n_pages > 1").select(
        *node_cols,
        "n_pages",
        "n_styles",
        F.least(F.col("of_styles") / max_entropy, F.lit(1.0)).alias("presentation"),
        (1 - F.col("of_phrases") / max_entropy).alias("content"),
    )
    rounded_scores = {name: F.round(name, 9) for name in ("presentation", "content")}
    return materialise_step(
        shared_nodes.withColumns(rounded_scores), "site-style-trees"
    )


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame,
    threshold: float = 0.3,
    min_share: float = 0.01,
    trust_markup: bool = True,
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with blank lines. Subtrees with importance below ``threshold`` are pruned.
    Only nodes on at least ``min_share`` of a site's pages can be template, which also bounds the
    data joined to each page. If the tree would prune everything, as with duplicate pages, only the
    markup is used. If ``trust_markup`` is false, element, class and role names give no hints.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty
    ``html`` gives an empty text, and there is no limit on page length or depth. A page whose
    ``url`` is null or whose host isn't in ``trees`` is scored on its own. Other columns are
    ignored, and empty input returns no rows.
    """
    site_sizes = trees.where("parent IS NULL").select(
        "site", F.col("n_pages").alias("site_pages")
    )
    frequent_nodes = trees.join(site_sizes, "site").where(
        F.col("n_pages") >= min_share * F.col("site_pages")
    )
    template_col = F.collect_list(F.struct("node", *_NodeStats._fields)).alias(
        "template"
    )
    templates = materialise_step(
        frequent_nodes.groupBy("site").agg(template_col), "site-templates"
    )

    site_pages = _with_sites(pages)
    if fits_broadcast(templates):
        with_templates = site_pages.join(F.broadcast(templates), "site", "left")
    else:
        with_templates = join_salted(site_pages, templates, "site", ["page_id", "url"])
    prune = partial(
        _prune_pages, threshold, trust_markup, get_block_bytes(pages.sparkSession)
    )
    return with_templates.mapInArrow(prune, site_pages.drop("site").schema)


def _with_sites(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    site = F.coalesce(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    return pages.select(
        "page_id", url.alias("url"), html.alias("text"), site.alias("site")
    )


def _uniform_entropy(n_pages: Column) -> Column:
    """Return the entropy of a uniform distribution over ``n_pages``, up to the saturation limit."""
    return F.log(F.least(n_pages, F.lit(_SATURATION_PAGES)))


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _assign_node_ids(outline: Outline) -> dict[Box, int]:
    """Assign each box a node id by hashing its label path, numbering same-label siblings."""
    node_ids = dict.fromkeys(outline.boxes[:1], 0)
    for box in outline.boxes:
        label_counts = Counter(child.label for child in box.children)
        ordinals = Counter()
        for child in box.children:
            ordinals[child.label] += label_counts[child.label] <= _MAX_NUMBERED_SIBLINGS
            node_ids[child] = _hash(
                f"{child.label} {ordinals[child.label]}", node_ids[box]
            )
    return node_ids


def _extract_page_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each page's nodes. ``items`` holds the style hash, then the distinct phrase hashes."""

    def iter_node_rows() -> Iterator[tuple]:
        for site, html in iter_rows(batches):
            outline, phrases = Outline(html), defaultdict(set)
            for leaf, text in outline.blocks:
                phrases[leaf].update(map(_hash, _PHRASE_END_PATTERN.split(text)))
            node_ids = _assign_node_ids(outline)
            for box, node_id in node_ids.items():
                style = _hash(
                    " ".join(box.tags or [child.label for child in box.children])
                )
                yield site, node_id, node_ids.get(box.parent), box.label, [
                    style,
                    *phrases[box],
                ]

    return to_batches(iter_node_rows(), _PAGE_NODE_ARROW_SCHEMA)


def _prune_pages(
    threshold: float,
    trust_markup: bool,
    chunk_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, chunk_bytes):
        templates, texts = {}, []
        for row, (site, html) in enumerate(iter_rows([chunk.select(["site", "text"])])):
            if site not in templates:
                entries = chunk["template"][row].as_py() or []
                templates[site] = {
                    entry.pop("node"): _NodeStats(**entry) for entry in entries
                }
            outline = Outline(html)
            roles = _propagate_roles(outline) if trust_markup else {}
            selected = _select_important_boxes(
                outline, roles, templates[site], threshold
            )
            selected = selected or _select_important_boxes(
                outline, roles, {}, threshold
            )
            texts.append(
                "\n\n".join(text for leaf, text in outline.blocks if leaf in selected)
            )
        yield chunk.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _propagate_roles(outline: Outline) -> dict[Box, str | None]:
    """Propagate roles top-down. Non-title leaves outside a declared article are boilerplate."""
    roles, chars_by_role = {}, Counter()
    for box in outline.boxes:
        parent_role = roles.get(box.parent)
        # Neither a form wrapping the whole page nor the article's own header is boilerplate.
        is_exempt = box.has_title and (
            parent_role or 2 * box.n_chars > outline.boxes[0].n_chars
        )
        is_overridden = parent_role == FURNITURE or (
            box.role == FURNITURE and is_exempt
        )
        roles[box] = parent_role if is_overridden else box.role or parent_role
        chars_by_role[roles[box]] += 0 if box.children else box.n_chars
    has_title = any(box.has_title and role == CONTENT for box, role in roles.items())
    if chars_by_role[CONTENT] * (10 if has_title else 1) > chars_by_role[None]:
        outside_leaves = [
            box for box in roles if not (roles[box] or box.children or box.has_title)
        ]
        roles |= dict.fromkeys(outside_leaves, FURNITURE)
    return roles


def _select_important_boxes(
    outline: Outline,
    roles: dict[Box, str | None],
    template: dict[int, _NodeStats],
    threshold: float,
) -> set[Box]:
    """Score subtrees bottom-up, prune them top-down, and return the remaining boxes."""
    node_ids = _assign_node_ids(outline)
    importance = {}
    important_chars = {}
    for box in reversed(outline.boxes):
        stats = template.get(node_ids[box], _NodeStats())
        role = roles.get(box)
        content_score = (
            fmean(map(importance.get, box.children)) if box.children else stats.content
        )
        # Varied presentation raises a node's score, but a uniform layout never lowers it.
        presentation_weight = 1 - _ATTENUATION**stats.n_styles
        score = content_score + presentation_weight * max(
            stats.presentation - content_score, 0
        )
        if role == FURNITURE:
            importance[box], important_chars[box] = 0, 0
        elif box.children:
            importance[box], important_chars[box] = score, sum(
                map(important_chars.get, box.children)
            )
        else:
            prior = 1 if role else 1 - box.n_link_chars / box.n_chars
            weights = stats.n_pages - 1, _PRIOR_PAGES[role == CONTENT]
            importance[box] = fmean([score, prior], weights)
            size = outline.boxes[0].n_chars if box.has_title else box.n_chars
            important_chars[box] = size if importance[box] >= threshold else 0

    selected = set()
    for box in outline.boxes:
        is_required = (
            important_chars[box]
            > _DISPENSABLE_SHARE * important_chars[outline.boxes[0]]
        )
        is_important = important_chars[box] and importance[box] >= threshold
        if (box.parent is None or box.parent in selected) and (
            is_required or is_important
        ):
            selected.add(box)
    return selected
