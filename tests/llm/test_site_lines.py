from costweave.llm.site_lines import drop_site_lines, host_of, visible_lines


def test_lines_on_many_pages_of_a_site_go(spark):
    rows = [(i, f"http://Shop.example:80/p{i}", f"Menu\n\n  text {i}\n Menu \nfoot {i % 4}", "clash", 1) for i in range(20)]
    rows += [(50 + i, f"https://u@other.example/{i}", f"Menu\nown {i}", None, None) for i in range(4)]
    rows += [(90, None, "Menu", None, None), (91, "http://shop.example/x", None, None, None), (92, "no url", "Menu", None, None),
             (93, "http://shop.example/y", "", None, None)]
    df = spark.createDataFrame(rows, "id long, url string, text string, site string, lines_dropped int").repartition(3)
    found = {r.id: (r.text, r.site, r.lines_dropped) for r in drop_site_lines(df, max_share=0.25).collect()}
    expected = {i: (f"\n  text {i}\nfoot {i % 4}", "shop.example", 2) for i in range(20)}
    expected |= {50 + i: (f"Menu\nown {i}", "other.example", 0) for i in range(4)}
    expected |= {90: ("Menu", None, 0), 91: (None, "shop.example", 0), 92: ("Menu", None, 0), 93: ("", "shop.example", 0)}
    assert found == expected
    assert drop_site_lines(df.limit(0)).count() == 0


def test_visible_lines_and_hosts(spark):
    html = "<html><script>a<b</script><!-- x --><p>One <b>two</b></p>\n <STYLE>p{}</STYLE><p> three</p></html>"
    df = spark.createDataFrame([(html, "ftp://A.b:1/x")], "h string, u string")
    assert tuple(df.select(visible_lines(df.h), host_of(df.u)).first()) == ("One\ntwo\nthree", "a.b")
