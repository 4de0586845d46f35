from martkit.llm.decontamination import benchmark_copies, without_benchmark

QUESTION = "A train leaves Berlin at 9 with 120 people. It takes 3 hours to reach Hamburg, where 45 people leave the train. How many people are left on the train then?"
PADDING = "Some other words stand here before anything else happens in this text. "


def _found(spark, texts, items=((1, QUESTION),)):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item long")
    items = spark.createDataFrame(list(items), "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in benchmark_copies(docs, items).collect()}


def test_copies_also_with_other_values(spark):
    other = QUESTION.replace("120", "250").replace("45", "61").replace("Hamburg", "Vienna").replace("hours", "minutes")
    mixed = QUESTION.replace("people are", "dogs were").replace("leave the", "board a").replace("takes", "needed")
    found = _found(spark, [PADDING + QUESTION, PADDING + other + " " + PADDING, PADDING * 9, None, "", mixed])
    assert set(found) == {(0, 1), (1, 1)}
    assert found[0, 1].same_values and not found[1, 1].same_values


def test_values_must_agree(spark):
    item = " ".join("take 5 apples and 5 pears from the 5 baskets now".split() * 3)
    steady, broken = item.replace("5", "8"), item
    for n in "123467890":
        broken = broken.replace("5", n, 1)
    assert set(_found(spark, [steady, broken], [(1, item)])) == {(0, 1)}


def test_different_values_stay_different(spark):
    item = "Maria met Paul in Rome before Anna came. In 1990 and again in 1995 she saw that Maria and Paul and Anna had left for Rome."
    merged = item.replace("1995", "7").replace("1990", "7")
    for name in ["Maria", "Paul", "Anna", "Rome"]:
        merged = merged.replace(name, "Zoe")
    other = item.replace("1995", "8").replace("1990", "7").replace("Paul", "Tom").replace("Rome", "Oslo")
    assert set(_found(spark, [merged, other], [(1, item)])) == {(1, 1)}


def test_short_items_match_as_whole_sentences(spark):
    items = [(1, "What is entropy?"), (2, "Why? Explain."), (3, "Rome"), (4, "..."), (5, "")]
    texts = [
        PADDING + "What is entropy? " + PADDING,
        "Quiz\nwhat is entropy\nRome\n",
        "He asked what is entropy? and left",
        "It fell. (Why?) Explain. Then go on.",
        "... Rome was not built in a day.",
        None,
        "",
    ]
    found = _found(spark, texts, items)
    assert set(found) == {(0, 1), (1, 1), (1, 3), (3, 2)}
    assert all(r.share == 1 and r.same_values for r in found.values())


def test_each_occurrence_has_its_own_values(spark):
    values = {"Berlin": "Vienna", "at 9": "at 7", "120": "250", "3 hours": "5 hours", "Hamburg": "Prague", "45": "31"}
    other = longer = QUESTION
    for old, new in values.items():
        other = other.replace(old, new)
        longer = longer.replace(old, new.replace("Prague", "New York"))
    spread = other.replace("people. It", f"people. {PADDING * 9} It")
    texts = [f"{QUESTION} {other}", f"{other} {QUESTION} {longer}", f"{longer} {other.replace('250', '260')}", spread]
    found = _found(spark, texts)
    assert set(found) == {(0, 1), (1, 1), (2, 1), (3, 1)}
    assert [found[n, 1].same_values for n in range(4)] == [True, True, False, False]
    assert found[0, 1].share == found[1, 1].share == 1


def test_names_at_the_start_of_sentences(spark):
    item = "Maria has 12 red pens and sells some of them. Tom buys half of the pens from her. Then Anna takes 2 more pens for school. How many pens does she still have now?"
    other = item.replace("Maria", "Julia").replace("Tom", "Peter").replace("Then Anna", "then Clara")
    sentences = "Maria ran. Tom sat. Anna sang. They met later. Who was there first of all?"
    short = sentences.replace("Maria", "Julia").replace("Tom", "Peter").replace("Anna", "Clara").replace(". They", ", they")
    found = _found(spark, [other, f"{PADDING}{short}", item], [(1, item), (2, sentences)])
    assert set(found) == {(0, 1), (1, 2), (2, 1)}
    assert found[2, 1].same_values and not found[0, 1].same_values
    assert found[0, 1].share == found[1, 2].share == 1


def test_repeated_rows_short_items_and_empty_tables(spark):
    found = _found(spark, [QUESTION, QUESTION], [(1, QUESTION), (1, QUESTION), (None, QUESTION), (3, "too short"), (4, None)])
    assert set(found) == {(0, 1), (1, 1), (0, None), (1, None)}
    assert not _found(spark, [], [(1, QUESTION)]) and not _found(spark, [QUESTION], [])


def test_rows_are_dropped_whatever_their_ids(spark):
    rows = [(None, QUESTION), (None, PADDING), (2, PADDING), (2, QUESTION), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    left = without_benchmark(docs, items).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, PADDING), (2, PADDING), (3, "")]
