from cairn.llm import repeats

SCHEMA = "doc_id long, text string, source string, n_chars int, cuts string"


def prose(name, words):
    """Sentences of eight made-up words that no other name gives."""
    each = [f"{name}{i}" for i in range(words)]
    return " ".join(" ".join(each[i:i + 8]).capitalize() + "." for i in range(0, words, 8))


def test_passages_are_cut_where_they_repeat(spark):
    passage = prose("shared", 64)
    stock = "Terms and conditions apply."
    rows = [
        (1, f"{prose('a', 40)} and then {passage} {prose('b', 24)}", "s", 0, "c"),
        (2, f"{prose('c', 40)}\n{passage.upper()}", "s", 0, "c"),
        (2, f"{prose('c', 40)}\n{passage.upper()}", "s", 0, "c"),
        (3, f"unfinished words {passage}\n{stock}\n{prose('d', 24)}", "s", 0, None),
        (4, f"{prose('e', 60)}\n{stock}", "s", 5, None), (5, passage, "s", 9, None), (6, None, None, None, None), (7, "", "", 0, ""),
        (None, f"{prose('f', 9)} {prose('g', 64)}", "s", 0, None), (8, f"{prose('h', 60)} {prose('g', 64)}", "s", 0, None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.kept_doc_id) for r in repeats.repeated_passages(docs).collect()}
    assert found == {(2, 1), (3, 1), (5, 1), (8, None)}
    cut = repeats.cut_repeats(docs)
    assert cut.columns == docs.columns
    got = sorted(((r.doc_id or 0, r.text) for r in cut.collect()), key=str)
    texts = {r[0] or 0: r[1] for r in rows} | {2: f"{prose('c', 40)}\n", 3: f"unfinished words \n{stock}\n{prose('d', 24)}", 8: prose("h", 60) + " "}
    assert got == sorted([(r[0] or 0, texts[r[0] or 0]) for r in rows if r[0] != 5], key=str)
    assert {r.doc_id: r.n_chars for r in cut.collect()}[3] == len(texts[3])


def test_spans_point_into_the_original_text(spark):
    passage = prose("é𝒳", 80)
    docs = spark.createDataFrame([(1, passage), (2, f"{prose('ß', 30)}  {passage}")], "doc_id long, text string")
    (span,) = repeats.repeated_passages(docs).collect()
    assert docs.filter("doc_id = 2").first().text[span.start:span.end] == passage and span.n_words == 80


def test_one_text_repeating_itself(spark):
    passage = prose("self", 80)
    docs = spark.createDataFrame([(1, f"{passage}\n{passage}\n{passage}")], "doc_id long, text string")
    assert repeats.cut_repeats(docs).first().text.strip() == passage
    assert repeats.cut_repeats(docs.limit(0)).count() == 0


def test_passages_without_sentences_are_found_wherever_they_are_pasted(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passages = {i: words(f"p{i}x", repeats.MIN_WORDS + repeats.REACH - 1) for i in range(40)}
    rows = [(i, f"{words(f'a{i}x', 9)} {p} {words(f'b{i}x', 9)}") for i, p in passages.items()]
    rows += [(100 + i, f"{words(f'c{i}x', 20)} {p} {words(f'd{i}x', 5)}") for i, p in passages.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.kept_doc_id) for r in repeats.repeated_passages(docs).collect()}
    assert found == {(100 + i, i) for i in passages}


def test_only_what_stands_together_earlier_is_cut(spark):
    first, second = prose("first", 24), prose("second", 24)
    rows = [(1, f"{first} {prose('a', 40)}"), (2, f"{second} {prose('b', 40)}"), (3, f"{first} {second}"), (4, "Again " * 70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in repeats.cut_repeats(docs).collect()}
    assert {i: left[i] for i in (1, 2, 3)} == dict(rows[:3])
    # The place that keeps a passage stays whole, also where a text repeats one word.
    assert len(left[4].split()) >= repeats.MIN_WORDS


def test_large_ids_beside_a_missing_one(spark):
    passage = prose("large", 80)
    rows = [(2**60 + 1, passage), (2**60 + 3, f"Again: {passage}"), (None, prose("other", 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert [(r.doc_id, r.kept_doc_id) for r in repeats.repeated_passages(docs).collect()] == [(2**60 + 3, 2**60 + 1)]
