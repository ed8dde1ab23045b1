"""Extract the main text of web pages using the layout inferred from other pages on the same host.

Scoring a page in isolation can select a long comment thread over a short article. Instead, every page scores its
containers and votes for the tag-and-class path of the best one. Spark aggregates the votes per host, and a second
pass extracts the text at the winning paths. The same aggregation detects boilerplate (``furniture``): containers
whose text, regardless of length, is identical across otherwise different pages.

Only pre-aggregated votes are shuffled, and each host's layout is one small row regardless of its page count.
"""

from collections import defaultdict
from collections.abc import Collection

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.corpus import map_texts, null_to_empty
from jobtide.llm.markup import Block, Container, parse_page
from jobtide.operators.joins import lookup
from jobtide.workspace import materialize

# A path must appear on this fraction of a host's pages, which limits each host to ten winning paths.
MIN_SHARE = 0.1
MIN_BOILERPLATE_PAGES = 3

# A container inherits only this fraction of its children's scores, so a plain wrapper does not outrank them.
_INHERITED_SCORE_WEIGHT = 0.6
_ARTICLE_BONUS = 2.0
_HEADLINE_BONUS = 1.8
_CONTENT_BONUS = 1.5
_MENU_LINK_DENSITY = 0.7

_PATH_VOTES_SCHEMA = (
    "ballots array<struct<path: long, vote: string, own_text: long, page_text: long>>"
)


def extract_main_text(pages: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, with one line per block and whitespace collapsed.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. A page with no host,
    or none of its host's winning paths, falls back to its own best container. Duplicate rows each count as a vote.
    """
    pages_with_host = pages.select(
        "page_id", "url", _extract_host(), null_to_empty("html").alias("html")
    )
    pages_with_layout = lookup(
        pages_with_host,
        materialize(infer_host_layouts(pages, min_share).drop("names")),
        ["host"],
        "left",
    )
    return map_texts(
        pages_with_layout.drop("host"),
        ["html", "winners", "furniture"],
        _extract_page_text,
        "text string",
    )


def infer_host_layouts(pages: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Infer the hashed content paths (``winners``) and boilerplate paths (``furniture``) of each ``host``.

    Content paths are sorted by descending vote count, then by their readable ``names``.
    """
    pages_with_host = pages.select(
        _extract_host(), null_to_empty("html").alias("html")
    ).filter(F.col("host") != "")
    votes = map_texts(
        pages_with_host, ["html"], _compute_path_votes, _PATH_VOTES_SCHEMA
    ).select("host", F.inline("ballots"))
    aggregated_votes = votes.groupBy("host", "path").agg(
        F.count("vote").alias("votes"),
        F.max("vote").alias("name"),
        F.count("own_text").alias("pages"),
        (
            (F.min("own_text") == F.max("own_text"))
            & (F.min("page_text") != F.max("page_text"))
        ).alias("constant"),
    )
    path_stats = materialize(aggregated_votes)
    paths_with_threshold = lookup(
        path_stats,
        path_stats.groupBy("host").agg((F.sum("votes") * min_share).alias("quorum")),
        ["host"],
    )
    is_content = F.col("votes") >= F.greatest("quorum", F.lit(1))
    is_boilerplate = F.col("constant") & (
        F.col("pages") >= F.greatest("quorum", F.lit(MIN_BOILERPLATE_PAGES))
    )
    ranked_paths = F.sort_array(
        F.collect_list(F.when(is_content, F.struct(-F.col("votes"), "name", "path")))
    )
    boilerplate_paths = F.collect_list(F.when(is_boilerplate, F.col("path")))
    paths_by_host = paths_with_threshold.filter(is_content | is_boilerplate).groupBy(
        "host"
    )
    return paths_by_host.agg(
        ranked_paths["path"].alias("winners"),
        ranked_paths["name"].alias("names"),
        boilerplate_paths.alias("furniture"),
    )


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return F.regexp_extract(F.lower(null_to_empty("url")), host_pattern, 1).alias(
        "host"
    )


def _compute_path_votes(page: str) -> tuple[list[tuple]]:
    """Return a vote for the best path and a text hash for every path, or no records for an unstructured page."""
    containers, blocks = parse_page(page)
    lines_by_path = defaultdict(list)
    for block in blocks:
        lines_by_path[containers[block.container].path].append(block.text)
    text_hashes = {
        path: xxhash.xxh64_intdigest("\n".join(lines)) >> 1
        for path, lines in lines_by_path.items()
    }
    page_hash = sum(text_hashes.values()) % 2**63
    best_path = _find_best_path(containers, blocks)
    if best_path == containers[0].path:
        return ([],)
    hash_records = [
        (path, None, text_hash, page_hash) for path, text_hash in text_hashes.items()
    ]
    return (
        [(best_path, _format_path(best_path, containers), None, None), *hash_records],
    )


def _extract_page_text(
    page: str, winners: list[int] | None, furniture: list[int] | None
) -> tuple[str]:
    """Extract the text at the first winning path in the page, skipping paths that contain only boilerplate."""
    containers, blocks = parse_page(page)
    page_paths = {container.path for container in containers}
    boilerplate_paths = set(furniture or ()) - {
        container.path for container in containers if container.tag == "article"
    }
    candidate_blocks = [
        block
        for block in blocks
        if containers[block.container].path not in boilerplate_paths
    ]
    for path in filter(page_paths.__contains__, winners or ()):
        if (
            selected_blocks := _select_content_blocks(
                path, containers, candidate_blocks, boilerplate_paths
            )
        ) or not _select_content_blocks(path, containers, blocks):
            break
    else:
        selected_blocks = _select_content_blocks(
            _find_best_path(containers, candidate_blocks),
            containers,
            candidate_blocks,
            boilerplate_paths,
        )
    return ("\n".join(block.text for block in selected_blocks),)


def _find_best_path(containers: list[Container], blocks: list[Block]) -> int:
    scores = _score_containers(containers, blocks)
    return containers[scores.index(max(scores))].path


def _score_containers(containers: list[Container], blocks: list[Block]) -> list[float]:
    """Score each container by its non-link text length, weighted by article, content and headline markup."""
    scores = [0.0] * len(containers)
    in_nested_article = _flag_nested_articles(containers, blocks)
    for block in blocks:
        if not in_nested_article[block.container]:
            scores[block.container] += len(block.text) - block.link_chars
    for index in range(len(containers) - 1, 0, -1):
        container = containers[index]
        scores[container.parent] += _INHERITED_SCORE_WEIGHT * scores[index]
        bonus = (
            _ARTICLE_BONUS
            if container.tag == "article"
            else _CONTENT_BONUS if container.claims_content else 1
        )
        scores[index] *= bonus * (_HEADLINE_BONUS if container.has_headline else 1)
    return scores


def _select_content_blocks(
    path: int,
    containers: list[Container],
    blocks: list[Block],
    furniture: Collection[int] = (),
) -> list[Block]:
    """Select the blocks at and below ``path`` with their headline, excluding boilerplate, menus and nested articles.

    Sections and containers sharing a class are all treated as parts of the text. Among other unnamed containers at
    ``path``, only the highest-scoring one is used.
    """
    scores = _score_containers(containers, blocks)
    best_index = max(
        range(len(containers)),
        key=lambda index: (containers[index].path == path, scores[index]),
    )
    is_multipart = (
        containers[best_index].tag == "section"
        or containers[best_index].label != containers[best_index].tag
    )
    link_counts = [container.links for container in containers]
    excess_link_chars = [0.0] * len(containers)
    for block in blocks:
        excess_link_chars[
            block.container
        ] += block.link_chars - _MENU_LINK_DENSITY * len(block.text)
    for index in range(len(containers) - 1, 0, -1):
        link_counts[containers[index].parent] += link_counts[index]
        excess_link_chars[containers[index].parent] += excess_link_chars[index]
    is_selected = [False] * len(containers)
    in_nested_article = _flag_nested_articles(containers, blocks)
    for index, container in enumerate(containers):
        is_menu = link_counts[index] > 1 and excess_link_chars[index] > 0
        is_candidate = (
            is_multipart
            if container.path == path
            else is_selected[container.parent] and container.path not in furniture
        )
        is_selected[index] = (
            index == best_index
            or is_candidate
            and not (is_menu or in_nested_article[index])
        )
    selected_blocks = [block for block in blocks if is_selected[block.container]]
    if not selected_blocks or any(block.tag == "h1" for block in selected_blocks):
        return selected_blocks
    return (
        _find_title_and_lead(
            best_index, containers, blocks[: blocks.index(selected_blocks[0])]
        )
        + selected_blocks
    )


def _find_title_and_lead(
    body_index: int, containers: list[Container], preceding_blocks: list[Block]
) -> list[Block]:
    """Find the title preceding the container at ``body_index``, along with its lead paragraphs.

    Searches the enclosing article or the ancestors marked as content, and falls back to the direct parent.
    """
    last_h1 = next(
        (block for block in reversed(preceding_blocks) if block.tag == "h1"), None
    )
    content_index = article_index = body_index
    while article_index and containers[article_index].tag != "article":
        article_index = containers[article_index].parent
    while content_index and not (
        containers[content_index].claims_content
        and last_h1
        and last_h1.container >= content_index
    ):
        content_index = containers[content_index].parent
    if article_index or content_index:
        intro_blocks, heading_containers = [], set()
        for block in (
            preceding_blocks
            if article_index
            else preceding_blocks[preceding_blocks.index(last_h1) :]
        ):
            is_lead = block.tag == "p" and block.link_chars <= _MENU_LINK_DENSITY * len(
                block.text
            )
            if (
                block.container >= article_index
                and block.tag in ("h1", "h2")
                or is_lead
                and block.container in heading_containers
            ):
                intro_blocks.append(block)
                heading_containers.add(block.container)
        return intro_blocks
    parent_index = containers[body_index].parent
    return [
        block
        for block in preceding_blocks[-1:]
        if parent_index and block.container == parent_index and block.tag == "h1"
    ]


def _flag_nested_articles(
    containers: list[Container], blocks: list[Block]
) -> list[bool]:
    """Flag the containers inside a nested article that follows the outer article's first paragraph.

    HTML uses this structure for comments and teasers without labelling them explicitly.
    """
    enclosing_articles = [0] * len(containers)
    for index, container in enumerate(containers):
        enclosing_articles[index] = (
            index
            if container.tag == "article"
            else enclosing_articles[container.parent]
        )
    articles_with_paragraph = set()
    in_nested_article = [False] * len(containers)
    for block in blocks:
        if article_index := enclosing_articles[block.container]:
            in_nested_article[article_index] |= (
                enclosing_articles[containers[article_index].parent]
                in articles_with_paragraph
                and not containers[article_index].has_headline
            )
            if block.tag == "p":
                articles_with_paragraph.add(article_index)
    for index, container in enumerate(containers):
        in_nested_article[index] |= in_nested_article[container.parent]
    return in_nested_article


def _format_path(path: int, containers: list[Container]) -> str:
    index = next(
        index for index, container in enumerate(containers) if container.path == path
    )
    labels = []
    while index:
        labels.append(containers[index].label)
        index = containers[index].parent
    return " > ".join(reversed(labels))
