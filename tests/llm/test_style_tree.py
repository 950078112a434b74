import html
import math
import re
from collections import Counter, defaultdict

import pytest

from groundshift.llm import queries
from groundshift.llm.html_outline import parse_outline
from groundshift.llm.page_pruning import main_text
from groundshift.llm.style_tree import build_style_trees, extract_main_text
from tests.llm.support import normalize_rows, generate_text, with_conflicting_columns


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_non_semantic_page(n):
    """Return a page with no semantic markup, along with its expected main text."""
    blocks = [generate_text(10 * n + k, 30) for k in range(2 + n % 3)] + [
        "Every story ends like this."
    ]
    body = "".join(f"<p>{block}" for block in blocks)
    page = f"""<div><ul><li>Home<li>About</ul></div>
        <div><div>{body}</div><div>Offer {n % 2}</div></div><div>Small print</div>"""
    return page, "\n".join(blocks)


def test_style_tree_detects_template_per_host_without_semantic_markup(spark):
    pages = [make_non_semantic_page(n) for n in range(12)]
    rows = [
        (n, f"https://News.example:80/{n}", page) for n, (page, _) in enumerate(pages)
    ]
    rows += [(20, "https://other.example/", pages[0][0]), (21, None, pages[0][0])]
    rows += [(22, "https://copies.example/", pages[0][0])] * 4
    full_text = f"Home\nAbout\n{pages[0][1]}\nOffer 0\nSmall print"
    expected = [
        (page_id, url, pages[page_id][1] if page_id < 20 else full_text)
        for page_id, url, _ in rows
    ]
    actual = extract_main_text(make_pages_df(spark, rows)).collect()
    assert normalize_rows(actual) == normalize_rows(expected)


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_preserves_shared_content_inside_article_bodies(spark, tag):
    shared_html = "<ul><li>Flour<li>Salt</ul><table><tr><td>Serves<td>4</table>"
    bodies = [
        f"<h1>Loaf {n}</h1><p>{generate_text(n, 30)}</p>{shared_html}" for n in range(5)
    ]
    pages = [f"<p>Welcome</p><{tag}>{body}</{tag}><p>Small print" for body in bodies]
    rows = [(n, "//bread.example", page) for n, page in enumerate(pages)]
    actual = [
        row.text
        for row in sorted(extract_main_text(make_pages_df(spark, rows)).collect())
    ]
    assert actual == [
        f"Loaf {n}\n{generate_text(n, 30)}\nFlour\nSalt\nServes\n4" for n in range(5)
    ]


def make_section_page(section, n):
    """Like ``make_non_semantic_page``, but wrap the page in a section-specific div."""
    page, text = make_non_semantic_page(n)
    css_class = "".join("bcdfghjklm"[int(digit)] for digit in str(section))
    return f"<div class={css_class}>{page}</div>", text


@pytest.mark.parametrize("sizes", [[300, 12], [12] * 300], ids=["minority", "many"])
def test_removes_each_section_template_on_large_host(spark, sizes):
    sections = [section for section, size in enumerate(sizes) for _ in range(size)]
    pages = [
        ("//large.example", *make_section_page(section, n))
        for n, section in enumerate(sections)
    ]
    pages += [("//small.example", *make_non_semantic_page(n)) for n in range(12)]
    rows = [(n, url, page) for n, (url, page, _) in enumerate(pages)]
    actual = sorted(extract_main_text(make_pages_df(spark, rows)).collect())
    assert [row.page_id for row in actual] == list(range(len(pages)))
    assert sum(row.text != text for row, (_, _, text) in zip(actual, pages)) == 0


def brute_force_importance(pages):
    """Compute element importance from one in-memory tree. Each element must be on three pages."""
    styles = defaultdict(Counter)
    texts = defaultdict(Counter)
    children = defaultdict(set)
    for outline in map(parse_outline, pages):
        for element in outline.elements:
            styles[element.key][tuple(element.style)] += 1
            children[element.parent and element.parent.key].add(element.key)
        for element, text in set(outline.blocks):
            texts[element.key][text] += 1
    total_chars = {}
    weighted_chars = {}
    importance = {}
    for node, style_counts in reversed(styles.items()):
        count, text_counts, child_nodes = (
            style_counts.total(),
            texts[node].items(),
            children[node],
        )
        total_chars[node] = sum(len(text) * n for text, n in text_counts) + sum(
            map(total_chars.get, child_nodes)
        )
        own_weighted_chars = sum(
            len(text) * n * (1 - math.log(n, count)) for text, n in text_counts
        )
        content_score = (
            own_weighted_chars + sum(map(weighted_chars.get, child_nodes))
        ) / max(total_chars[node], 1)
        style_entropy = -sum(
            n / count * math.log(n / count, count) for n in style_counts.values()
        )
        importance[node] = style_entropy + 0.9 ** len(style_counts) * (
            content_score - style_entropy
        )
        weighted_chars[node] = max(importance[node], content_score) * total_chars[node]
    return importance


def test_rare_and_deep_branches_contribute_to_parent_importance(spark):
    pages = ["<div></div>" * n + f"<div><div>Menu {n}" for n in range(30)]
    pages.append("<section>" * 2000 + "Small print")
    rows = [
        (n, "//a.example", f"<div>{page}<p>{n}") for n, page in enumerate(pages * 3)
    ]
    tree = build_style_trees(make_pages_df(spark, rows)).collect()
    expected = brute_force_importance(page for _, _, page in rows)
    assert len(tree) == len(expected)
    assert {row.node: row.importance for row in tree} == pytest.approx(expected)
    for row in sorted(tree, key=lambda row: -row.depth):
        assert row.branch_importance == pytest.approx(expected[row.node])
        expected[row.parent] = max(expected[row.parent], expected[row.node])


def test_importance_is_one_minus_entropy(spark):
    rows = [
        (n, "//a.example", f"<div>same</div><div>{n % 2}</div><div>{n}</div>")
        for n in range(4)
    ]
    leaves = build_style_trees(make_pages_df(spark, rows)).filter("depth = 1").collect()
    assert sorted(row.importance for row in leaves) == pytest.approx(
        [0, 0.9 * 0.5, 0.9]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; <b>b</b>c&#233;\n&nbsp; d<br>e<p>1 < 2",
            "a &lt; bcé d e\n1 < 2",
        ),
        ('<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">x', "x"),
        (
            "<header>h</header><nav>n</nav>x<aside>a</aside><form>f</form><footer>f</footer>",
            "x",
        ),
        ("<div>out</div><article><header><h1>h</h1></header><p>x</article>out", "h\nx"),
        (
            "<main>x<div id=comments><article>c</article></div><p class=notice>n<p>y</main>",
            "x\ny",
        ),
        (
            "<p>a <span class='ad'>b <span>c</span> d</span> e<svg/> f<p hidden>g",
            "a e f",
        ),
        ("<form><div class='has-sidebar'><main>x</main><div>s</div></div></form>", "x"),
        (
            "<div class='post has-comments tag-social'>x</div><div class=next-article>y",
            "x\ny",
        ),
        ("<table><tr><td class=menu>m<td>a<tr><td>b</table></div>c", "a\nb\nc"),
        ("<nav>n</nav><article></article><footer>f", ""),
        ("x<script>never closed", "x"),
        ("<nav>n</nav><article class='post comments-open'><p>x</article>", "x"),
        (
            "<div class=content-sidebar-wrap><p>x</p><div class=sidebar>s</div></div>",
            "x",
        ),
        (
            "<article><h2 id=related-work>h</h2><section id=social-impact>x</section>",
            "h\nx",
        ),
        ("<article><p>a <span class=share-price>12</span> b</article>", "a 12 b"),
        ("<article><p>x</p><ol class=commentlist><li>c<li>d</ol></article>", "x"),
        (
            f"<div><p>{generate_text(1, 20)}</div><article><h2>Read next</h2></article>",
            generate_text(1, 20),
        ),
        (
            "<form><div class=masthead><h1>m</h1></div><h1>h</h1><p>story</form>",
            "h\nstory",
        ),
    ],
)
def test_markup_rules(page, text):
    assert main_text(page, {}) == text


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, "https://a.example/", None),
        (2, "https://a.example/", ""),
        (None, "no url", "<div>" * 20_000 + "deep"),
        (4, "https://a.example/", f"<p>{long_text}"),
    ]
    actual = extract_main_text(make_pages_df(spark, rows)).collect()
    assert {row.page_id: row.text for row in actual} == {
        1: "",
        2: "",
        None: "deep",
        4: long_text,
    }
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def article_row(page):
    article = (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
    blocks = (
        " ".join(html.unescape(part).split()) for part in re.split("<[^>]*>", article)
    )
    text = "\n".join(filter(None, blocks))
    return page["page_id"], page["url"], text, len(text)


def test_query_returns_article_text_blocks(spark, corpus, corpus_rows):
    expected = map(article_row, corpus_rows("pages"))
    assert normalize_rows(
        queries.page_texts(spark, corpus).collect()
    ) == normalize_rows(expected)


def strip_semantic_markup(page):
    stripped = re.sub(
        r"<(/?)(?:article|aside|footer|form|header|main|nav)\b", r"<\1div", page or ""
    )
    return re.sub(r' (?:class|id|role)="[^"]*"', "", stripped)


def test_query_extracts_articles_without_semantic_markup(spark, corpus_rows, tmp_path):
    pages = corpus_rows("pages")
    stripped = {page["page_id"]: strip_semantic_markup(page["html"]) for page in pages}
    # The sample has too few pages per host, so redistribute them across eight hosts.
    rows = [
        (page_id, f"//{page_id % 8}.example", page)
        for page_id, page in stripped.items()
    ]
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual = {
        row.page_id: row.text
        for row in queries.page_texts(spark, str(tmp_path)).collect()
    }
    assert actual == {page_id: text for page_id, _, text, _ in map(article_row, pages)}
    assert all(
        main_text(page, {}) != actual[page_id] for page_id, _, page in rows if page
    )
