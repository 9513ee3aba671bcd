from costweave.llm.main_text import Page, extract_main_text

LINES = ["It rained in the hills for the third day, and the river rose by a metre.",
         "Farmers moved their sheep to higher ground before the bridge was closed.",
         "The council expects the water to fall again on Sunday, if no more rain comes."]


def page(body, comments=2):
    """A made-up page whose names say little, with a longer talk below on some pages."""
    talk = "".join(f"<div class='c{i}'>I saw this too, and it was much worse further up the valley, believe me.</div>" for i in range(comments))
    return (f"<html><head><title>x</title><script>if (a<b) document.write('<p>no</p>')</script></head><body class='no-sidebar'>"
            f"<div class=top><a href=/>Home</a> <a href=/n>News of the whole region and the world</a></div>"
            f"<div class='cookie-notice'>We use cookies to make this site work and to count our readers every day.</div>"
            f"<div class='b7'>{body}</div><div class='t9'>{talk}</div><form>Search <input></form><footer>&copy; us</footer></body></html>")


def test_sites_agree_on_the_container(spark):
    bodies = [f"<h1>Flood {i}</h1>" + "".join(f"<p>{line} {i}" for line in LINES) for i in range(6)]
    rows = [(i, f"http://news.example/{i}", page(body, 0 if i else 40), "clash") for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "id int, url string, html string, text string").repartition(3)
    found = {row.id: row.text for row in extract_main_text(df).collect()}
    # The talk on page 0 is longer than its article, but the other pages outvote it.
    assert found == {i: "\n\n".join([f"Flood {i}", *(f"{line} {i}" for line in LINES)]) for i in range(6)}


def test_odd_pages(spark):
    article = "<article><header><h1>A &amp; B</h1></header><p>One\n <b>two</b><br>three &lt;3 &#233; 1 < 2<ul><li>four<li>five</ul>"
    rows = [(1, None, article + "<div class='comments'><p>Nice!</div>"), (2, "http://x.example", None), (3, "http://x.example", ""),
            (4, "no url", "<nav><a href=/>Home</a></nav>"), (5, "http://x.example", "Plain words without any tag, but long enough."),
            (6, "http://x.example", "<p>" + "long text. " * 50_000), (1, None, article)]
    df = spark.createDataFrame(rows, "id int, url string, html string")
    found = [(row.id, row.text) for row in extract_main_text(df).collect()]
    text = "A & B\n\nOne two three <3 é 1 < 2\n\nfour\n\nfive"
    assert sorted(found) == [(1, text), (1, text), (2, ""), (3, ""), (4, ""), (5, rows[4][2]), (6, ("long text. " * 50_000).strip())]
    assert extract_main_text(df.limit(0)).count() == 0


def test_names_around_the_text():
    html = ("<div class='post-12 hentry'><div class='entry-header'>by me</div><div class='lead'>Short start.</div><div class='entry-content'>"
            f"<p>{LINES[0]}</p><div class='ad-box'>Buy now!</div><p>{LINES[1]}</p></div><div class='post-comments'>{LINES[2]}</div></div>")
    found = Page(html)
    assert found.paths[found.best()] == "body/div.post-"
    assert found.text_in("body/div.post-") == f"Short start.\n\n{LINES[0]}\n\n{LINES[1]}"
