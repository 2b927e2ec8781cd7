"""Page text and URL verdicts on made-up pages."""

from keelson.llm import pages, urls
from tests.llm.conftest import prose


def page(k, body, host="site.example"):
    return (k, f"https://{host}/a/{k}", f"<!DOCTYPE html><html><head><title>T</title></head><body>{body}</body></html>")


def build(spark, rows):
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "page_id bigint, url string, html string, host int, templates int")
    return df.repartition(2)


def test_blocks_references_and_broken_markup():
    html = """<body><header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav>
      <article class="post has-sidebar"><header><h1>A &amp; B&nbsp;&lt;c&gt;</h1></header>
      <p><b>First   line<br>goes
      on<p>Second</b> <i>para</i>graph</p><ul><li>one<li>two</ul>
      <script>var x = "</p><p>no";</script><style>p{}</style><form>Mail <input></form>
      <div class="share-buttons">Share</div><aside>More</aside><!-- note -->
      <table><tr><td>x<td>y</table><div id="comments"><p>Nice!</p></div></article><footer>F</footer>"""
    text = pages.block_text(pages.PageTree(html).root)
    assert text == "A & B <c>\nFirst line goes on\nSecond paragraph\none\ntwo\nx\ny"
    assert pages.block_text(pages.PageTree("plain text only").root) == "plain text only"
    assert pages.block_text(pages.PageTree("<div>" * 50_000 + "deep" + "</div>" * 9).root) == "deep"


def test_layout_names_do_not_empty_pages():
    words, more = prose(1, 40), prose(2, 25)
    bodies = [
        f'<div class="layout has-sidebar"><article><p>{words}</p></article><div class="sidebar">{more}</div></div>',
        f'<div id="no-comments"><main><p>{words}</p></main></div>',
        f'<div class="page has-sidebar"><div><p>{words}</p></div><div class="sidebar"><p>{more}</p></div></div>',
        f'<form action="/"><input><div class="ad">Buy</div><p>{words}</p></form>',
        f'<form action="/"><article><p>{words}</p></article></form><form>Search {more}</form>',
        f'<header class="banner"><h1>Site</h1><article><p>{words}</p></article></header>',
    ]
    for body in bodies[:5]:
        assert pages.block_text(pages.PageTree(f"<body>{body}</body>").root) == words
    assert words in pages.block_text(pages.PageTree(bodies[5]).root)
    inline = '<article><p>They sent a <span class="notice">notice</span> about <a class="related">it</a>.</p></article>'
    assert pages.block_text(pages.PageTree(inline).root) == "They sent a notice about it."


def test_copied_sections_stay_beside_different_teasers(spark):
    parts = "".join(f"<section><p>{prose(k, 30)}.</p></section>" for k in range(4))
    menu = "<div><span>All stones</span> <a href='/'>Start</a></div>"
    rows = [page(k, f"{menu}{parts}<p>{prose(100 + k, 12)}.</p>") for k in range(6)]
    texts = {r.page_id: r.text for r in pages.main_text(build(spark, rows)).collect()}
    for k in range(6):
        assert texts[k] == "\n".join([*(f"{prose(n, 30)}." for n in range(4)), f"{prose(100 + k, 12)}."])


def plain_templates(found, least=5):
    """Containers of each host that stand around enough different texts, by plain counting."""
    around = {}
    for host, outline in found:
        for digest, rest, *_ in outline.containers:
            around.setdefault((host, digest), set()).add(rest)
    return {key for key, texts in around.items() if len(texts) >= least}


def test_template_counts_match_brute_force(spark):
    rows = []
    for k in range(60):
        box = [f"<div><b>Box {k % 7}</b> of stones</div>", f"<section><p>{prose(k % 9, 12)}.</p></section>"]
        rows.append(page(k, f"{box[k % 2]}<p>{prose(200 + k, 40)}.</p><div>end {k % 3}</div>", f"h{k % 2}.example"))
    trees = [(k % 2, pages.outline(pages.PageTree(html).root)) for k, _, html in rows]
    templates = plain_templates(trees)
    assert templates
    texts = {r.page_id: r.text for r in pages.main_text(build(spark, rows + rows[:9])).collect()}
    for k, (host, outline) in enumerate(trees):
        assert texts[k] == pages.article_text(outline, {d for h, d in templates if h == host})


def test_recurring_containers_are_deleted_and_quotes_stay(spark):
    # No tag or class name gives the template away.
    top = "<div class='x1'><span>Welcome</span> <a href='/'>to the site</a></div>"
    end = "<div><p>All about stones</p><div>since 1999</div></div>"
    quote = "<p>A passage that many pages quote.</p>"
    rows = [page(k, f"{top}<section><h2>Title {k}</h2><p>{prose(k, 30)}</p>{quote}</section>{end}") for k in range(30)]
    copies = [page(100 + k, f"<div><p>Same {prose(1, 20)}</p></div>", "copies.example") for k in range(30)]
    odd = [(200, None, None), (201, "https://site.example/x", ""), (202, "no address", "<p>Alone</p>"), (None, None, "<p>x")]
    df = build(spark, rows + copies + odd + rows[:1])
    found = pages.main_text(df)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    texts = {r.page_id: r for r in found.collect()}
    for k in range(30):
        assert texts[k].text == f"Title {k}\n{prose(k, 30)}\nA passage that many pages quote."
        assert texts[100 + k].text == f"Same {prose(1, 20)}"
        assert texts[k].n_chars == len(texts[k].text)
    assert (texts[200].text, texts[201].text, texts[202].text, texts[None].text) == ("", "", "Alone", "x")
    assert found.count() == len(rows + copies + odd) + 1
    assert pages.main_text(df.limit(0)).count() == 0


def test_copied_articles_stay_whole_in_other_surroundings(spark):
    menu = "<div><a href='/'>Start</a> <span>All about stones</span></div>"
    whole = f"<div><p>{prose(1, 40)}</p><p>{prose(2, 30)}</p></div>"
    parts = "".join(f"<section><p>{prose(k, 30)}</p></section>" for k in (3, 4, 5))
    rows = []
    for k in range(8):
        around = f"<script>var page = {k}</script><p>{k + 1} May 2020</p>", f"<div><a href='/{k}'>Related: {prose(k, 12)}</a></div>"
        rows += [page(k, menu + around[0] + whole), page(10 + k, menu + around[0] + parts)]
        rows += [page(20 + k, menu + whole + around[1]), page(30 + k, f"{menu}<p>{prose(50 + k, 30)}</p>")]
        # Lists that show the whole article among others.
        rows.append(page(40 + k, f"{menu}<div><p>{prose(60 + k, 90)}</p></div>{whole}"))
    texts = {r.page_id: r.text for r in pages.main_text(build(spark, rows)).collect()}
    for k in range(8):
        date = f"{k + 1} May 2020\n"
        assert texts[k] == f"{date}{prose(1, 40)}\n{prose(2, 30)}"
        assert texts[10 + k] == date + "\n".join(prose(n, 30) for n in (3, 4, 5))
        assert texts[20 + k].startswith(f"{prose(1, 40)}\n{prose(2, 30)}")
        assert texts[30 + k] == prose(50 + k, 30)


def test_templates_of_few_pages_on_a_large_host(spark):
    notice = "<div><p>This part of the site is closed in winter.</p></div>"
    rows = [page(k, f"{notice if k < 6 else ''}<p>{prose(k, 30)}</p>") for k in range(900)]
    texts = {r.page_id: r.text for r in pages.main_text(build(spark, rows)).collect()}
    assert all(texts[k] == prose(k, 30) for k in range(900))


def test_hosts_paths_and_longest_rule(spark):
    cases = [
        ("HTTP://WWW.Example.COM/en/1?q#f", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("http://badexample.com/en/x", "badexample.com", "/en/x", "com/", "allow"),
        ("https://a.net/es/?x=://b.com/", "a.net", "/es/", "net/es/", "block"),
        ("https://a.net?x/fr/", "a.net", "", None, None),
        ("https://x.com", "x.com", "", None, None),
        ("mailto:someone", "", "", None, None),
        (None, "", "", None, None),
        ("x://ÄB.org#/a", "Äb.org", "", None, None),
    ]
    out = urls.judge_urls(build(spark, [(k, c[0], None) for k, c in enumerate(cases)])).collect()
    assert len(out) == len(cases)
    for r in out:
        _, host, path, rule, verdict = cases[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in ("allow", "block") and (verdict is None or r.verdict == verdict)


def test_templates_learn_from_ruled_urls(spark):
    rules = [("block", "shop.example", "/offers/2"), ("allow", "shop.example", "/guides/2")]
    rows = [(k, f"http://shop.example/{['offers', 'guides'][k % 2]}/{[2, 3][k % 3 == 0]}{k:04}", None) for k in range(300)]
    out = urls.judge_urls(build(spark, rows + rows[:2]), rules=rules).collect()
    assert len(out) == 302
    assert {r.template for r in out} == {"/offers/*", "/guides/*"}
    assert all(r.verdict == ["block", "allow"][r.page_id % 2] for r in out)
    assert urls.judge_urls(build(spark, rows).limit(0)).count() == 0


def test_only_varying_branches_get_a_wildcard(spark):
    rows = [(k, f"http://shop.example/users/u{k:03}/profile", None) for k in range(60)]
    rows += [(100 + k, f"http://shop.example/docs/{['start', 'help'][k % 2]}/{k}/a/b", None) for k in range(60)]
    rows += [(200, "http://shop.example", None)]
    found = {r.page_id: r.template for r in urls.judge_urls(build(spark, rows)).collect()}
    assert {found[k] for k in range(60)} == {"/users/*/profile"}
    assert {found[100 + k] for k in range(60)} == {"/docs/start/*/**", "/docs/help/*/**"}
    assert found[200] == "/"
