import html
import random
import re

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import pages
from tests.helpers import collect_sorted_rows

# All pages in this file are synthetic test data.
FIRST_PARAGRAPH = "The river rose overnight, and by morning, the lower meadows lay under a foot of water."
SECOND_PARAGRAPH = "Farmers moved their herds uphill; nobody was hurt, although two barns were damaged."
THIRD_PARAGRAPH = "Officials expect the level to fall by Friday, unless, as some fear, more rain arrives."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
LINKS_HTML = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(30))
COMMENTS_HTML = (
    "<div class=q><b>Sam</b><p>We saw it too, from the bridge. Stay safe!</p></div>" * 4
)
BYLINED_POST_HTML = f"<a href=/sam>Sam</a> <time>2 May</time><p>{THIRD_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}</p>"
TEASER_HTML = f"<article><h3><a href=/next>Drought ahead</a></h3><p>{THIRD_PARAGRAPH} {THIRD_PARAGRAPH}</p></article>"
ARTICLE_LINES = ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]

CASES = {
    "semantic tags": (
        f"<header><h1>The Daily</h1></header><nav><ul>{LINKS_HTML}</ul></nav><main><article>"
        f"<header><h1>Flood</h1></header>{BODY_HTML}<div class='inline-ad'>{FIRST_PARAGRAPH}</div>"
        f"<h2>Outlook</h2><ul><li>Dry<li>Mild</ul><footer>Share this.</footer></article>"
        f"<section id=comments>{COMMENTS_HTML * 9}</section></main><aside>{BODY_HTML}</aside>"
        "<form><p>Sign up, today.</p></form><div class=cookieNotice>We use cookies.</div>",
        [
            "Flood",
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
            THIRD_PARAGRAPH,
            "Outlook",
            "Dry",
            "Mild",
        ],
    ),
    "meaningless names": (
        f"<div class=a><ul>{LINKS_HTML}</ul></div><div class=b><div class=c><h1>Flood</h1></div>"
        f"<div class=d>{BODY_HTML}<h2>End</h2></div><div class=e>{COMMENTS_HTML}</div></div>"
        "<div class=f>Buy boots, now.</div><div class=g><p>All rights reserved.</p></div>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH, "End"],
    ),
    "content inside a form": (
        f"<form><div class=with-sidebar><div><h1>Flood</h1>{BODY_HTML}</div>"
        "<div class=sidebar><p>More, elsewhere.</p></div></div></form>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
    ),
    "boxes without names": (
        f"<div><ul>{LINKS_HTML}</ul></div><div><h1>Flood</h1>{BODY_HTML}</div><div><p>{FIRST_PARAGRAPH}</p></div>",
        ARTICLE_LINES,
    ),
    "layout table": (
        f"<table><tr><td>The Daily<tr><td><ul>{LINKS_HTML}</ul>Visit us.<td><h1>Flood</h1>{BODY_HTML}"
        "<tr><td>All rights reserved.</table>",
        ARTICLE_LINES,
    ),
    "layout table without a headline": (
        f"<table><tr><td>Visit us.<td>{BODY_HTML}<td><p>Buy boots.</table>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
    ),
    "comments inside the article": (
        f"<article><h1>Flood</h1>{BODY_HTML}<div><h3>4 comments</h3>{COMMENTS_HTML}</div>"
        f"<ol>{f'<li>{BYLINED_POST_HTML}' * 9}</ol></article>",
        ARTICLE_LINES,
    ),
    "only the comment is an article": (
        f"<main><div><h1>Flood</h1>{BODY_HTML}</div><div><article>{BYLINED_POST_HTML}</article></div></main>",
        ARTICLE_LINES,
    ),
    "teasers": (
        f"<main><article><h1>Flood</h1>{BODY_HTML}</article>{TEASER_HTML * 9}</main>",
        ARTICLE_LINES,
    ),
    "classes that give a state or topic": (
        f"<div class=has-sidebar><article class='tag-cookies comments-open'><h2>Flood</h2>{BODY_HTML}"
        f"</article><div class=comments>{COMMENTS_HTML * 9}</div></div>",
        ARTICLE_LINES,
    ),
    "inline furniture": (
        f"<article><span class=ad>Buy boots.</span><p>{FIRST_PARAGRAPH}</p>"
        "<pre>x = 1 <span class=comment># one</span></pre></article>",
        [FIRST_PARAGRAPH, "x = 1 # one"],
    ),
    "headline and lead in the story's header": (
        "<header><h1>The Daily</h1></header><div class=post><div class=post-header><h1>Flood</h1>"
        f"</div><div class=a><p>Wet feet.</p></div><div class=b>{BODY_HTML}</div></div>",
        ["Flood", "Wet feet.", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
    ),
    "headline known by the title": (
        "<title>Flood</title><div class=a><h1>The Daily</h1><p>News, daily.</p></div>"
        f"<div class=b><h2>Flood</h2>{BODY_HTML}</div>",
        ARTICLE_LINES,
    ),
    "site name as title and first h1": (
        "<title>The Daily</title><div class=a><h1>The Daily</h1><p>News, daily.</p></div>"
        f"<div class=b><h1>Flood</h1>{BODY_HTML}</div>",
        ARTICLE_LINES,
    ),
    "sections with linked headings": (
        f"<main><h1>Flood</h1><section id=a>{BODY_HTML}</section>"
        "<section id=b><h2><a href=#b>End</a></h2><p>Dry.</p></section></main>",
        [*ARTICLE_LINES, "End", "Dry."],
    ),
    "paragraphs in boxes of their own": (
        f"<article><div class=a><h1>Flood</h1>{BODY_HTML}</div>"
        f"{'<div class=b><p>Look at the <a href=/map>map</a>.</p></div>' * 2}</article>",
        [*ARTICLE_LINES, "Look at the map.", "Look at the map."],
    ),
    "sections named like furniture": (
        f"<article><h1>Flood</h1>{BODY_HTML}"
        f"<section id=related-work><h2>Related work</h2><p>{FIRST_PARAGRAPH}</p></section>"
        "<section id=side-effects><h2>Side effects</h2><p>None.</p></section>"
        f"<section id=discussion><h2>What it means</h2><p>{SECOND_PARAGRAPH}</p></section>"
        f"<section id=navigation><h2>Navigation</h2><p>{THIRD_PARAGRAPH}</p></section></article>",
        [*ARTICLE_LINES, "Related work", FIRST_PARAGRAPH, "Side effects", "None."]
        + ["What it means", SECOND_PARAGRAPH, "Navigation", THIRD_PARAGRAPH],
    ),
    "furniture with the same names": (
        f"<article><h1>Flood</h1>{BODY_HTML}<div class=share><p>Share this, please.</p></div>"
        f"<section id=related><h2>Related</h2><ul>{LINKS_HTML}</ul></section>"
        f"<div class=related-posts>{TEASER_HTML.replace('article', 'div') * 3}</div>"
        f"<section class=newsletter><h2>Newsletter</h2>{BODY_HTML}</section>"
        f"<form>{BODY_HTML}</form></article><div class=sidebar>{BODY_HTML * 2}</div>",
        ARTICLE_LINES,
    ),
    "headings named like furniture": (
        f"<article><h1>Flood</h1>{BODY_HTML}<h2 id=social-impact>Impact</h2><p>{FIRST_PARAGRAPH}</p>"
        f"<h2 id=market-share>Market share</h2><p>{SECOND_PARAGRAPH}</p></article>",
        [*ARTICLE_LINES, "Impact", FIRST_PARAGRAPH, "Market share", SECOND_PARAGRAPH],
    ),
    "no h1, inside a form": (
        f"<form><nav><ul>{LINKS_HTML}</ul></nav><article><h2>Flood</h2>{BODY_HTML}</article></form>",
        ARTICLE_LINES,
    ),
    "no h1, inside a wrapper named after the sidebar": (
        f"<div class=content-sidebar-wrap><div class=a><h2>Flood</h2>{BODY_HTML}</div>"
        f"<div class=sidebar><p>{THIRD_PARAGRAPH}</p></div></div><div class=z>All rights reserved.</div>",
        ARTICLE_LINES,
    ),
    "page builder": (
        "<div class=page><h1>Flood</h1>"
        + "".join(
            f"<div class=builder-widget><div class=builder-widget-box>{block}</div></div>"
            for block in (
                f"<p>{FIRST_PARAGRAPH}</p>",
                "<h2>Later</h2>",
                f"<p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>",
            )
        )
        + "</div>",
        ["Flood", FIRST_PARAGRAPH, "Later", SECOND_PARAGRAPH, THIRD_PARAGRAPH],
    ),
    "list of items with linked headings": (
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><ol>{TEASER_HTML.replace('article', 'li') * 2}</ol>"
        f"<h2><a href=/map>Map</a></h2><p>{SECOND_PARAGRAPH}</p></article>",
        [
            "Flood",
            FIRST_PARAGRAPH,
            *["Drought ahead", f"{THIRD_PARAGRAPH} {THIRD_PARAGRAPH}"] * 2,
            "Map",
            SECOND_PARAGRAPH,
        ],
    ),
    "list items that open with a linked sentence": (
        f"<article><h1>Flood</h1>{BODY_HTML}"
        f"<ol>{'<li><p>Open the <a href=/map>map</a> first.<p>Then zoom in.' * 2}</ol></article>",
        [*ARTICLE_LINES, *["Open the map first.", "Then zoom in."] * 2],
    ),
    "callout and code between paragraphs": (
        f"<main><h1>Flood</h1>{BODY_HTML}<div class=callout><p>Stay dry.</p></div>"
        f"<div class=highlight><pre>level = 3</pre></div><div class=e>{COMMENTS_HTML}</div></main>",
        [*ARTICLE_LINES, "Stay dry.", "level = 3"],
    ),
    "comments as plain paragraphs": (
        f"<article><h1>Flood</h1>{BODY_HTML}<h3>Comments</h3>{BODY_HTML * 3}<h4>Sam</h4><p>Agreed.</p>"
        "<h2>Update</h2><p>Dry again.</p></article>",
        [*ARTICLE_LINES, "Update", "Dry again."],
    ),
    "comments under other headings and names": (
        f"<article><h1>Flood</h1>{BODY_HTML}<div class=replies>{BODY_HTML}</div>"
        f"<h3>12 Responses</h3>{BODY_HTML}<h3>Leave a Reply</h3></article>",
        ARTICLE_LINES,
    ),
    "code in nested boxes, straight in the body": (
        f"<div class=a>The Daily</div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div class=b><div class=c>"
        f"<pre>level = 3</pre></div></div><p>{SECOND_PARAGRAPH}</p><div class=d>Buy boots.</div>",
        ["Flood", FIRST_PARAGRAPH, "level = 3", SECOND_PARAGRAPH],
    ),
    "boxes that differ only by a serial number": (
        f"<div><h1>Flood</h1><div class=part-4f2a1b>{BODY_HTML * 3}</div>"
        "<div class=part-9c1d07><p>Dry.</p></div></div>",
        [*ARTICLE_LINES, *ARTICLE_LINES[1:] * 2, "Dry."],
    ),
    "title in a box of its own": (
        f"<div class=post><div class=a><h3>Flood</h3></div><div class=b>{BODY_HTML}</div></div>",
        ARTICLE_LINES,
    ),
    "teasers under a heading of their own": (
        f"<main><h1>Flood</h1>{BODY_HTML}<div class=a><h2>More</h2>"
        f"{TEASER_HTML.replace('article', 'div') * 9}</div></main>",
        ARTICLE_LINES,
    ),
    "markup and references": (
        "<title>T</title><style>p{}</style><script>a='</p>'</script><article><!-- no -->"
        "<p><b>One\n  &amp;<br>t<i>w</i>o&nbsp;&#233;<p>1 &lt; 2<span hidden>x</span></i></div>"
        "<p style='display: none'>x</p><table><tr><td>a<td>b<tr><td>c</table>",
        ["One & two é", "1 < 2", "a", "b", "c"],
    ),
    "short article, long advert": (
        f"<div class=ad>{BODY_HTML}</div><article><p>Hi",
        ["Hi"],
    ),
    "plain text": ("just words", ["just words"]),
    "deep nesting": (
        "<div>" * 5_000 + BODY_HTML,
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
    ),
    "long heading, deeply nested": (
        "<div>" * 20_000 + "<h2>" + "1" * 50_000,
        ["1" * 50_000],
    ),
    "long heading in deeply nested sections": (
        "<section id=related>" * 20_000 + "<h2>" + "related " * 10_000,
        [" ".join(["related"] * 10_000)],
    ),
    "very long": (
        BODY_HTML * 5_000,
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH] * 5_000,
    ),
    "only furniture": (
        f"<nav><ul>{LINKS_HTML}</ul></nav><footer>{FIRST_PARAGRAPH}</footer>",
        [],
    ),
    "only comments": (f"<body><h2>Comments</h2>{BODY_HTML}", []),
    "broken declarations": ("<![x]><!><?y><p>Fine.</p><a href='", ["Fine."]),
    "endless number": (f"<p>a&#{'9' * 5_000};", ["a\ufffd"]),
    "empty": ("", []),
    "null": (None, []),
}


def test_extracts_main_text_from_varied_layouts(spark):
    rows = [(name, markup, "clash") for name, (markup, _) in CASES.items()]
    pages_df = spark.createDataFrame(
        rows + rows[:1], "url string, html string, text string"
    )

    extracted = collect_sorted_rows(pages.extract_main_text(pages_df), "url", "text")

    assert len(extracted) == len(CASES) + 1
    for name, text in extracted:
        assert text == "\n\n".join(CASES[name][1]), name
    assert pages.extract_main_text(pages_df.filter(F.lit(False))).collect() == []


def test_extraction_threshold_applies_to_block_scores(spark):
    markup = f"<nav>Home</nav><div class=a>{BODY_HTML}</div><div class=b>Aside.</div>"
    pages_df = spark.createDataFrame([(markup,), (None,)], "html string")

    blocks, null_page_blocks = [
        row.blocks for row in pages.score_blocks(pages_df).collect()
    ]

    assert null_page_blocks == []
    assert [block.tag for block in blocks] == ["nav", "p", "p", "p", "div"]
    assert [block.score for block in blocks[1:4]] == [1, 1, 1]
    assert blocks[0].score < 1e-4 < blocks[4].score < 0.5
    low_threshold_text = (
        pages.extract_main_text(pages_df, threshold=blocks[4].score).first().text
    )
    assert low_threshold_text == "\n\n".join(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH, "Aside."]
    )
    with pytest.raises(ValueError):
        pages.extract_main_text(pages_df, threshold=0)


def test_scores_are_between_0_and_1_for_malformed_html():
    rng = random.Random(1)
    tags = sorted(pages.BLOCK_TAGS) + [
        "a href=/x",
        "time",
        "span",
        "b",
        "title",
        "script",
    ]
    attrs = [
        f" {attr}={keyword}"
        for keyword in pages.KEYWORD_WEIGHTS
        for attr in ("id", "class")
    ]
    texts = [FIRST_PARAGRAPH, "Comments", "Related", "x", " "]
    for _ in range(1_000):
        fragments = [
            rng.choice(
                [
                    f"<{tag}{rng.choice(attrs)}>",
                    f"<{tag}>",
                    f"</{tag}>",
                    rng.choice(texts),
                ]
            )
            for tag in rng.choices(rng.sample(tags, 8), k=rng.randrange(60))
        ]
        assert all(
            0 <= score <= 1
            for _, _, score in pages._score_html_blocks("".join(fragments) * 2)
        )


def test_scores_depend_only_on_density_ratios_without_class_keywords(spark):
    rng, rows, expected = random.Random(1), [], []
    for page_id in range(200):
        markup, blocks = "", []
        for div_index in range(rng.randint(1, 5)):
            n_containers, punctuation = rng.randint(1, 3), rng.choice(
                ["", "", ".", ",;."]
            )
            texts = [
                f"{'word ' * rng.randint(1, 30)}end{punctuation}"
                for _ in range(3 * n_containers)
            ]
            items = [
                f"<li><p>{'<p>'.join(texts[n : n + 3])}"
                for n in range(0, len(texts), 3)
            ]
            markup += f"<div class=box{div_index}><ul>{''.join(items)}</ul></div>"
            length = sum(map(len, texts))
            n_punctuation = len(punctuation) * len(texts)
            ratio_product = (
                length**2
                / n_containers
                * (1 + n_punctuation)
                * (1 + n_punctuation / n_containers)
            )
            blocks += [(text, ratio_product**0.25) for text in texts]
        max_score = max(score for _, score in blocks)
        rows.append((page_id, markup))
        # The top score propagates to every other div across two boundaries, decaying to 1/16.
        expected.append(
            [(text, max(score / max_score, 1 / 16)) for text, score in blocks]
        )

    scored_df = pages.score_blocks(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    extracted = collect_sorted_rows(
        pages.extract_main_text(scored_df), "page_id", "blocks", "text"
    )

    for (_, blocks, text), expected_blocks in zip(extracted, expected, strict=True):
        assert [block.score for block in blocks] == pytest.approx(
            [score for _, score in expected_blocks]
        )
        assert text == "\n\n".join(
            text for text, score in expected_blocks if score >= 0.5
        )
    assert (
        sum(
            any(score < 0.5 for _, score in expected_blocks)
            for expected_blocks in expected
        )
        > 100
    )


def test_job_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, markup in collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/pages.parquet")
    ):
        article = re.search("<article>(.*)</article>", markup, re.S)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(pages.page_texts(spark, sample_dir)) == expected
