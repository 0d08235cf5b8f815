"""Hosts, paths, rules and the word model for addresses."""

from ecotable.llm.urls import WordSplitter, judged, word_counts


def test_rules_and_words(spark):
    cases = {
        "http://Shop.Example.COM/fr/1?a=/en/": ("shop.example.com", "/fr/1", "com/", "allow"),
        "https://m.example.com/en/7#top": ("m.example.com", "/en/7", "example.com/en/", "block"),
        "https://www.example.com/en/7": ("www.example.com", "/en/7", "www.example.com/en/", "allow"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/7": ("notexample.com", "/en/7", "com/", "allow"),
        "http://x.net/es/9": ("x.net", "/es/9", "net/es/", "block"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://x.net/ES/9": ("x.net", "/ES/9", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?q=://": ("example.com", "", None, "allow"),
        "cheap-pills.example.org": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "https://www.cheap-pills.example.org/en/926/": ("www.cheap-pills.example.org", "/en/926/", None, "block"),
        "https://freebets.example.org/en/1": ("freebets.example.org", "/en/1", None, "block"),
        "https://onlinecasinobonus.org/": ("onlinecasinobonus.org", "/", None, "block"),
        "https://citylibrary.org/books": ("citylibrary.org", "/books", None, "allow"),
        "https://ÉCOLE.org/" + "long" * 5000: ("École.org", "/" + "long" * 5000, None, "allow"),
    }
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "id long, url string, host string")
    got = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged(df).collect()}
    assert got == dict(enumerate(cases.values()))


def test_names_are_cut_into_known_words():
    splitter = WordSplitter({"free": 20, "bets": 5, "the": 100, "therat": 30, "rat": 3, "win": 9, "freebets": 50}, {"free", "therat"})
    assert splitter.split("freebets") == ["free", "bets"]
    assert splitter.split("therat") == ["therat"]
    assert splitter.split("zzqqx") == ["zzqqx"]
    assert splitter.split("") == []


def test_rare_words_are_known_in_large_tables(spark):
    letters = "abcdefghijklmnop"
    common = ["".join(letters[i >> 4 * k & 15] for k in range(4)) + "q" for i in range(50_001)]  # made-up words, each seen twice
    urls = [f"https://x.org/{'/'.join(common[i:i + 100])}" for i in range(0, len(common), 100)] * 2
    urls += ["https://zwettl.org/", "https://casinozwettl.org/"]
    got = judged(spark.createDataFrame(list(enumerate(urls)), "id long, url string"))
    assert got.count() == len(urls)
    assert got.where("host = 'casinozwettl.org'").first()["verdict"] == "block"


def test_no_pages(spark):
    assert judged(spark.createDataFrame([], "id long, url string")).count() == 0


def test_joined_names_are_not_counted_as_words(spark):
    pages = spark.createDataFrame([("free-bets.com", "/" + "internationalization" * 2 + "/free")], "host string, path string")
    assert {r["word"]: r["count"] for r in word_counts(pages).collect()} == {"free": 2, "bets": 1, "com": 1}
