"""Detect truncated downloads by following "next" pagination links from the first page."""

from pyspark.sql import DataFrame

from gaugecast.functions.documents import with_document
from gaugecast.relational import aggregate, derive_columns, project
from gaugecast.session import checkpoint_to_shared_dir

FETCH_KEY = ["gauge_id", "fetch_id"]
PAGE_LINKS_SCHEMA = (
    "STRUCT<features: ARRAY<STRUCT<>>, links: ARRAY<STRUCT<rel: STRING, href: STRING>>>"
)
SHORT_CHAIN_LINKS = 256


def summarize_page_chains(
    pages: DataFrame, max_in_row_links: int = SHORT_CHAIN_LINKS
) -> DataFrame:
    """Summarize each download: pages landed, reachable pages and records, depth, and whether a last page is reached.

    Downloads with up to ``max_in_row_links`` distinct links are traversed within a single row. Longer ones use
    iterative joins, which have no length limit. Both strategies give the same result.
    """
    links = checkpoint_to_shared_dir(_deduplicate_links(pages))
    fetches = aggregate(
        links, FETCH_KEY, pages_landed="sum(pages)", n_links="count_if(readable)"
    )
    readable_links = links.filter("readable")
    long_fetches = fetches.filter(f"n_links > {max_in_row_links}")
    if long_fetches.isEmpty():
        traversal_stats = _traverse_in_row(readable_links)
    else:
        # Spark splits a skewed join only if the other side is not an aggregate on the join key.
        long_fetches = checkpoint_to_shared_dir(long_fetches)
        traversal_stats = _traverse_in_row(
            readable_links.join(long_fetches, FETCH_KEY, "left_anti")
        ).unionByName(
            _traverse_with_joins(
                readable_links.join(long_fetches, FETCH_KEY, "left_semi")
            )
        )
    return project(
        fetches.join(traversal_stats, FETCH_KEY, "left"),
        *FETCH_KEY,
        "pages_landed",
        pages_reached="coalesce(pages_reached, 0)",
        records_reached="coalesce(records_reached, 0)",
        max_depth="coalesce(max_depth, 0)",
        complete="coalesce(complete, false)",
    )


def _deduplicate_links(pages: DataFrame) -> DataFrame:
    """Group pages with the same incoming and outgoing links, counting their pages and records."""
    page_metadata = project(
        with_document(pages, PAGE_LINKS_SCHEMA),
        *FETCH_KEY,
        "page_id",
        "followed_href",
        readable="document.features IS NOT NULL",
        next_href="get(filter(document.links, link -> link.rel = 'next'), 0).href",
        records="array_size(document.features)",
    )
    keys = [*FETCH_KEY, "readable", "followed_href", "next_href"]
    return aggregate(
        page_metadata.distinct(), keys, pages="count(*)", records="sum(records)"
    )


def _traverse_in_row(links: DataFrame) -> DataFrame:
    """Collect each download's links into an array and run a breadth-first search from its first pages."""
    link_arrays = aggregate(
        links,
        FETCH_KEY,
        links="collect_list(struct(followed_href, next_href, pages, records))",
    )
    link_arrays = derive_columns(
        link_arrays, first_pages="filter(links, link -> link.followed_href IS NULL)"
    )
    bfs_expr = """aggregate(
        links,
        named_struct('frontier', first_pages, 'reached', slice(links, 1, 0), 'depth', 0),
        (walk, step) -> if(size(walk.frontier) = 0, walk, named_struct(
            'frontier', array_except(
                filter(links, link -> array_contains(walk.frontier.next_href, link.followed_href)),
                walk.reached || walk.frontier),
            'reached', walk.reached || walk.frontier,
            'depth', walk.depth + 1)))"""
    return project(
        derive_columns(link_arrays, walk=bfs_expr),
        *FETCH_KEY,
        pages_reached="aggregate(walk.reached.pages, 0L, (total, pages) -> total + pages)",
        records_reached="aggregate(walk.reached.records, 0L, (total, records) -> total + records)",
        max_depth="walk.depth",
        complete="exists(walk.reached, link -> link.next_href IS NULL)",
    )


def _traverse_with_joins(links: DataFrame) -> DataFrame:
    """Compute minimum depths by iterative edge relaxation with pointer jumping.

    Shortcut edges double in length each iteration. They only follow links with a single successor, so each iteration
    adds at most one per link. A linear chain of n pages converges in about log2(n) iterations.
    """
    node_keys = [*FETCH_KEY, "source"]
    # Prefix real links to reserve the empty string for first pages, which have no incoming link.
    links = checkpoint_to_shared_dir(
        derive_columns(
            links,
            source="coalesce('>' || followed_href, '')",
            target="'>' || next_href",
        )
    )
    edges = project(
        links.filter("target IS NOT NULL"), *node_keys, "target", length="1L"
    )
    shortcuts = aggregate(
        edges, node_keys, target="max(target)", length="count(*)"
    ).filter("length = 1")
    depths = project(links.filter("source = ''"), *node_keys, depth="1L").distinct()
    max_path_length = links.count()
    shortcut_length = 1
    previous_state = None
    while True:
        candidate_depths = project(
            edges.join(depths, node_keys),
            *FETCH_KEY,
            source="target",
            depth="depth + length",
        )
        depths = checkpoint_to_shared_dir(
            aggregate(
                depths.unionByName(candidate_depths), node_keys, depth="min(depth)"
            )
        )
        state = depths.selectExpr("count(*)", "sum(depth)").first()
        if state == previous_state:
            break
        previous_state = state
        if 2 * shortcut_length < max_path_length:
            midpoints = project(shortcuts, *FETCH_KEY, origin="source", source="target")
            shortcuts = project(
                midpoints.join(shortcuts, node_keys),
                *FETCH_KEY,
                "target",
                source="origin",
                length="2 * length",
            )
            shortcuts = checkpoint_to_shared_dir(shortcuts)
            shortcut_length = 2 * shortcut_length
            edges = edges.unionByName(shortcuts)
    return aggregate(
        links.join(depths, node_keys),
        FETCH_KEY,
        pages_reached="sum(pages)",
        records_reached="sum(records)",
        max_depth="int(max(depth))",
        complete="bool_or(next_href IS NULL)",
    )
