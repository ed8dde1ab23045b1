"""Tests for benchmark decontamination. All questions and the names in them are synthetic."""

import re

from jobtide.llm import decontamination, jobs
from jobtide.llm.corpus import read_corpus
from jobtide.llm.decontamination import (
    LeakCriteria,
    decontaminate,
    find_leaks,
    flag_contaminated,
)
from jobtide.llm.templates import NAME, NUMBER, UNIT, WORD, Tokens
from tests.llm.corpora import (
    collect_document_rows,
    documents,
    make_empty_corpus,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, make_dataframe

QUESTION_TEMPLATE = (
    "{0} cycles {2} {4} to the old market on a sunny morning, and {1} walks {3} {4} to the same market."
    " How much further than {1} has {0} travelled if {0} also cycles the {2} {4} back home?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Mira", "Tobin", 12, 3, "miles")
BOILERPLATE_PHRASE = "which of the following is the best way to tell"
NUMBERS = (12, 7, 33, 41, 5, 19, 28, 64, 3, 50, 22, 9)


def benchmark(spark, *texts):
    return make_dataframe(spark, enumerate(texts), "item_id long, text string")


def find_contaminated(spark, texts: dict[str, str], *items: str) -> set[str]:
    docs = documents(
        spark,
        [
            f"{generate_text(i)} {text} {generate_text(i + 100)}"
            for i, text in enumerate(texts.values())
        ],
    )
    rows = flag_contaminated(docs, benchmark(spark, *items)).collect()
    assert len(rows) == len(texts)
    return {list(texts)[row.doc_id] for row in rows if row.contaminated}


def test_numbers_units_and_names_get_typed_placeholders():
    tokens = Tokens.of(
        [
            "The Mira ran 1,200.5km in twenty minutes; miles per hour: 3",
            "",
            "miles 東京",
        ]
    )
    first_text_kinds = [
        WORD,
        NAME,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        WORD,
        UNIT,
        NUMBER,
    ]
    assert tokens.kinds.tolist() == [*first_text_kinds, WORD, WORD, WORD]
    assert tokens.bounds.tolist() == [0, 12, 12, 15]


def test_flags_copied_and_reparameterised_questions(spark):
    reparameterised = QUESTION_TEMPLATE.format("Odile", "Mira", "7.5", "four", "km")
    leaks = {
        "verbatim": BENCHMARK_ITEM,
        "upper case": BENCHMARK_ITEM.upper(),
        "lower case, other spacing": re.sub(r"\W+", " \n", BENCHMARK_ITEM.lower()),
        "reparameterised": reparameterised,
        "with a word put in": reparameterised.replace(
            "same market", "same busy market"
        ),
        "twice, with different values": reparameterised
        + QUESTION_TEMPLATE.format("Pavo", "Lune", 1, 1, "yards"),
        "a long excerpt": " ".join(generate_text(900, 60).split()[20:34]),
        "sharp s in upper case": generate_text(900, 60).upper(),
        "a short item": "what colour is ripe quince",
    }
    assert (
        find_contaminated(
            spark,
            leaks,
            BENCHMARK_ITEM,
            generate_text(900, 60),
            "What colour is ripe quince?",
        )
        == leaks.keys()
    )


def test_flags_question_with_changed_name_and_pronouns(spark):
    template = "{0} feeds {2} hens before {1} sells {2} eggs, and {1} gives {2} aunt 4 of them. What is left for {3} then?"
    texts = {
        "new name and pronouns": template.format("Tobin", "he", "his", "him"),
        "other words instead": template.format("Tobin", "nobody", "some", "lunch"),
    }
    assert find_contaminated(
        spark, texts, template.format("Mira", "she", "her", "her")
    ) == {"new name and pronouns"}


def test_multi_word_number_fills_one_slot(spark):
    template = "A baker packs {0} rolls into {1} boxes and sells {2} rolls from {1} boxes for {3} coins. What remains?"
    texts = {
        "spelled out": template.format(
            "two hundred forty", "twenty-one", "sixty five", "one thousand"
        ),
        "one number becomes two": template.replace(
            "from {1}", "from twenty-two"
        ).format(9, "twenty-one", 5, 7),
    }
    assert find_contaminated(spark, texts, template.format(120, 12, 30, 45)) == {
        "spelled out"
    }
    assert Tokens.of(["twenty one", "", "two hundred", "six"]).bounds.tolist() == [
        0,
        1,
        1,
        2,
        3,
    ]


def test_ignores_inconsistent_slots_and_coincidental_overlaps(spark):
    reparameterised = QUESTION_TEMPLATE.format("Odile", "Pavo", 40, 9, "km")
    clean_texts = {
        "one name becomes two": reparameterised.replace("if Odile", "if Lune"),
        "two names become one": QUESTION_TEMPLATE.format("Odile", "Odile", 40, 9, "km"),
        "one number becomes two": reparameterised.replace("the 40", "the 41"),
        "slots of the wrong type": QUESTION_TEMPLATE.format(
            5, 6, "Odile", "Pavo", "slowly"
        ),
        "a common phrase": "to the old market on a sunny morning, and",
        "nothing but placeholders": "Odile Pavo 1 2 3 4 5 6 7 8 9",
    }
    assert (
        find_contaminated(
            spark, clean_texts, BENCHMARK_ITEM, "Mira Tobin 9 8 7 6 5 4 3 2 1"
        )
        == set()
    )


def format_numbers(offset: int = 0, count: int = len(NUMBERS)) -> str:
    return ", ".join(str(number + offset) for number in NUMBERS[:count])


def test_detects_mostly_numeric_items_and_ignores_unrelated_numbers(spark):
    median_template = "What is the median of {}?"
    division_template = "What is {} divided by 8?"
    items = [
        median_template.format(format_numbers()),
        "What is 1234 times 5678?",
        division_template.format(format_numbers(200, 6)),
    ]
    leaks = [
        *items,
        median_template.format(format_numbers(100)),
        division_template.format(format_numbers(300, 6)),
    ]
    clean_texts = [
        format_numbers(100),
        f"{median_template.format(format_numbers(100, 4))} {generate_text(1)} {format_numbers(100)}",
        "What is 2 times 3?",
        f"What is {format_numbers(300, 6)}?",
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(2)} {text} {generate_text(3)}"
            for text in leaks + clean_texts
        ],
    )
    actual = find_leaks(docs, benchmark(spark, *items)).drop("document_key").collect()
    assert_same_rows(
        actual,
        [
            (0, 0, 1.0, 0),
            (1, 1, 1.0, 0),
            (2, 2, 1.0, 0),
            (3, 0, 1.0, 12),
            (4, 2, 1.0, 6),
        ],
    )


def test_numbers_after_boilerplate_are_checked_per_slot(spark):
    template = "What is the mode of {}, {}, {}?"
    items = [
        template.format(format_numbers(offset), 999, 999)
        for offset in range(LeakCriteria().stock_items)
    ]
    texts = {
        "reparameterised": template.format(format_numbers(100), 1, 1),
        "split": template.format(format_numbers(100), 1, 2),
    }
    assert find_contaminated(spark, texts, *items) == {"reparameterised"}


def test_find_leaks_reports_item_id_and_changed_slot_count(spark):
    docs = documents(spark, [QUESTION_TEMPLATE.format("Mira", "Tobin", 20, 3, "miles")])
    leaks = find_leaks(docs, benchmark(spark, generate_text(1), BENCHMARK_ITEM)).drop(
        "document_key"
    )
    assert_same_rows(leaks.collect(), [(0, 1, 1.0, 2)])


def test_boilerplate_does_not_cause_cartesian_product(spark, monkeypatch):
    candidate_pairs = set()
    original_occurrences = decontamination._occurrences

    def spy_occurrences(matches):
        candidate_pairs.update(
            map(tuple, matches.select("doc_id", "item_id").collect())
        )
        return original_occurrences(matches)

    monkeypatch.setattr(decontamination, "_occurrences", spy_occurrences)
    items = [f"{BOILERPLATE_PHRASE} {generate_text(700 + i, 20)}" for i in range(40)]
    docs = documents(
        spark,
        [items[3], *[f"{BOILERPLATE_PHRASE} {generate_text(i)}" for i in range(40)]],
    )
    assert_same_rows(
        find_leaks(docs, benchmark(spark, *items)).drop("document_key").collect(),
        [(0, 3, 1.0, 0)],
    )
    assert candidate_pairs == {(0, 3)}


def test_deferring_boilerplate_does_not_change_contamination_flags(spark):
    instruction = generate_text(600, 15)
    items = [
        f"{prefix} {generate_text(700 + i, 20)}"
        for prefix in (BOILERPLATE_PHRASE, instruction)
        for i in range(5)
    ]
    items += [
        QUESTION_TEMPLATE.format("Mira", "Tobin", number, 3, "miles")
        for number in range(5)
    ]
    leaks = [
        " ".join(items[2].split()[:13]),
        instruction,
        items[8],
        QUESTION_TEMPLATE.format("Odile", "Pavo", 40, 9, "km"),
    ]
    docs = documents(
        spark,
        [
            *leaks,
            BOILERPLATE_PHRASE,
            " ".join(items[2].split()[:12]),
            generate_text(600, 12),
        ],
    )
    deferred_rows, baseline_rows = (
        flag_contaminated(
            docs, benchmark(spark, *items), LeakCriteria(stock_items=threshold)
        )
        .drop("n_items")
        .collect()
        for threshold in (3, 100)
    )
    assert_same_rows(deferred_rows, baseline_rows)
    assert {row.doc_id for row in deferred_rows if row.contaminated} == set(
        range(len(leaks))
    )


def test_edge_case_rows_are_dropped_only_if_their_text_is_contaminated(spark):
    long_text_suffix = " ".join(generate_text(23, 150_000).split()[-15:])
    items = benchmark(
        spark,
        None,
        "",
        "yes",
        generate_text(27, 20),
        generate_text(28, 20),
        generate_text(30, 20),
        generate_text(30, 20),
        long_text_suffix,
    )
    leaked_texts = {
        generate_text(27),
        generate_text(28),
        generate_text(30),
        generate_text(23, 150_000),
    }
    clean_docs = decontaminate(
        make_edge_case_documents(spark), items.union(items.selectExpr("NULL", "text"))
    )
    assert_same_rows(
        collect_document_rows(clean_docs),
        [row for row in make_edge_case_rows() if row[1] not in leaked_texts],
    )


def test_empty_corpus_or_benchmark_flags_nothing(spark):
    assert (
        flag_contaminated(
            make_empty_corpus(spark), benchmark(spark, BENCHMARK_ITEM)
        ).collect()
        == []
    )
    assert find_contaminated(spark, {"item": BENCHMARK_ITEM}) == set()


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_data
):
    items = [
        row.text.casefold()
        for row in read_corpus(spark, sample_data, "benchmark").collect()
    ]
    docs = read_corpus(spark, sample_data, "documents").collect()
    expected = [
        (doc.doc_id, any(item in doc.text.casefold() for item in items)) for doc in docs
    ]
    assert_same_rows(
        jobs.run_decontamination(spark, sample_data)
        .select("doc_id", "contaminated")
        .collect(),
        expected,
    )
