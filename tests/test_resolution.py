"""Entity resolution tests. All names are synthetic test data, and misspellings are intentional."""

import random

import pytest

from jobtide import views
from jobtide.resolution import employers, places, synonyms
from tests.support import at, frame, collect_sorted_rows, make_skill_rows, write_tables


@pytest.fixture
def employer_data(tmp_path) -> str:
    counts = {
        "Harbor & Finch Ltd": 20,
        "HARBOR AND FINCH": 3,
        "Harbor & Finch Ltd, Inc. ": 1,
        "Harbr & Finch": 4,
        "Habr & Finch": 1,
        "Harbor & Winch": 9,
        "Studio 54": 9,
        "Studio 55": 1,
        "Ace": 9,
        "Axe": 1,
        "Inc.": 1,
        "???": 1,
        "!!!": 1,
        " ": 1,
        None: 1,
    }
    postings = [
        {"company": name, "job_level": "Senior"}
        for name, count in counts.items()
        for _ in range(count)
    ]
    return write_tables(tmp_path, job_postings=postings)


def test_company_resolution_merges_variants_and_rare_typos_but_not_distinct_names(
    spark, employer_data
):
    rows = collect_sorted_rows(
        employers.run_company_name_resolution(spark, employer_data)
    )
    assert [row for row in rows if row[2] != "same"] == [
        ("HARBOR AND FINCH", "Harbor & Finch Ltd", "form", 3, 29),
        ("Habr & Finch", "Harbor & Finch Ltd", "typo", 1, 29),
        ("Harbor & Finch Ltd, Inc. ", "Harbor & Finch Ltd", "form", 1, 29),
        ("Harbr & Finch", "Harbor & Finch Ltd", "typo", 4, 29),
    ]
    assert len(rows) == 13


def make_random_names(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.sample("bcdfghklmnprstvaeiou", 9)).title() for _ in range(count)
    ]


def add_typo(rng: random.Random, name: str) -> str:
    """Return the name with one interior letter deleted, duplicated or transposed with the next."""
    pos = rng.randrange(1, len(name) - 2)
    return name[:pos] + rng.choice(
        [
            name[pos + 1 :],
            name[pos] + name[pos:],
            name[pos + 1] + name[pos] + name[pos + 2 :],
        ]
    )


def test_company_resolution_merges_injected_typos_without_false_positives(spark):
    rng = random.Random(0)
    names = make_random_names(rng, 60)
    typos = {add_typo(rng, name): name for name in names} | {"Gogle": "Google"}
    company_towns = [
        (name, name) for name in [*names, "Google", "Maker Foods", "Clinic C"]
    ] * 6
    company_towns += [
        *typos.items(),
        *[(name[:-1] + "x", "elsewhere") for name in names],
    ]
    company_towns += [
        ("Baker Foods", "Maker Foods"),
        ("Clinic A", "Clinic C"),
        ("Clinic B", "Clinic C"),
    ]
    postings = frame(
        spark,
        "job_postings",
        [
            {"company": name, "job_location": f"{town} Town"}
            for name, town in company_towns
        ],
    )
    merged = employers.resolve_companies(postings).filter("match_kind != 'same'")
    assert (
        dict(collect_sorted_rows(merged.select("company", "resolved_company"))) == typos
    )


def test_company_ranking_counts_all_spelling_variants(spark, employer_data):
    top_companies = employers.run_resolved_top_companies(spark, employer_data).filter(
        "company_rank <= 2"
    )
    assert collect_sorted_rows(top_companies) == [
        ("Senior", "Ace", 9, 2),
        ("Senior", "Harbor & Finch Ltd", 29, 1),
    ]


@pytest.fixture
def place_data(tmp_path) -> str:
    posting_locations = (
        ["Élmford, NW"] * 4
        + ["Élmford, SE"] * 2
        + ["ÉLMFORD, NW ", "Élmford, NW (remote)"]
    )
    posting_locations += [
        "Greater Élmford Area",
        "Almford, NW",
        "Remote",
        "Northland (Remote)",
        "\t",
        "",
        None,
    ]
    lookup_keys = [
        "elmford nw",
        "Elmford",
        "Elmfrod, SE",
        "Elmfrd",
        "remote",
        "Nowhere",
        "x" * 5000,
        " ",
        None,
    ]
    return write_tables(
        tmp_path,
        job_postings=[{"job_location": text} for text in posting_locations],
        lookup_requests=[
            {
                "request_id": request_id,
                "report_kind": kind,
                "lookup_key": key,
                "requested_at": at(0),
            }
            for request_id, (kind, key) in enumerate(
                [*[("location", key) for key in lookup_keys], ("city", "Almford")]
            )
        ],
    )


def test_each_location_and_lookup_key_resolves_to_at_most_one_place(spark, place_data):
    rows = collect_sorted_rows(places.run_location_name_resolution(spark, place_data))
    canonical_names = [
        "Élmford, NW",
        "Élmford, SE",
        "Almford, NW",
        "Remote",
        "Northland (Remote)",
    ]
    assert {text: (place, kind) for text, place, kind, *_ in rows} == {
        **{text: (text, "same") for text in canonical_names},
        **dict.fromkeys(
            ["ÉLMFORD, NW ", "Élmford, NW (remote)", "elmford nw"],
            ("Élmford, NW", "form"),
        ),
        **dict.fromkeys(["Greater Élmford Area", "Elmford"], ("Élmford, NW", "town")),
        **dict.fromkeys(["\t", "Nowhere", "x" * 5000], (None, "unknown")),
        "remote": ("Remote", "form"),
        "Elmfrod, SE": ("Élmford, SE", "typo"),
        "Elmfrd": ("Élmford, NW", "typo"),
    }
    assert (len(rows), sum(row[3] for row in rows), sum(row[4] for row in rows)) == (
        16,
        13,
        7,
    )


def test_location_resolution_matches_injected_variants_without_false_positives(spark):
    rng = random.Random(0)
    towns = make_random_names(rng, 40)
    posting_locations = [f"{town}, AB" for town in towns]
    posting_locations += [
        "Springfield, MA",
        "Columbus, OH",
        "Dayton, OH",
        "Salem, OR",
        "Salem, MA",
        "Oakland, CA",
        "Oaklawn, IL",
    ]
    unmatched_keys = [
        "Springfield, MO",
        "Springfield, Maine",
        "Columbus, OK",
        "Layton",
        "Layton, OH",
        "Salem",
        "Oakla",
    ]
    unmatched_keys += [
        text
        for town in towns
        for text in (f"{town}, AC", f"Greater X{town[1:]} Area", f"{town[:-1]}x")
    ]
    expected = {
        **dict.fromkeys([*unmatched_keys, "Greater Spring Area"]),
        **dict.fromkeys(
            ["Springf", "Springfield, M", "Springfield, Massachusetts"],
            "Springfield, MA",
        ),
        **{
            text: f"{town}, AB"
            for town in towns
            for text in (add_typo(rng, town), town[:6], f"{town[:-1]}x, ab")
        },
    }
    resolved = places.resolve_locations(
        frame(
            spark,
            "job_postings",
            [{"job_location": text} for text in posting_locations],
        ),
        frame(
            spark,
            "lookup_requests",
            [{"report_kind": "location", "lookup_key": text} for text in expected],
        ),
    )
    assert (
        dict(
            collect_sorted_rows(
                resolved.filter("lookup_count > 0").select("location_text", "place")
            )
        )
        == expected
    )


def test_location_stats_and_cards_count_all_spelling_variants(spark, place_data):
    stats = places.run_resolved_location_stats(spark, place_data).filter(
        "job_count > 1"
    )
    counts = collect_sorted_rows(
        stats.select("location_key", "job_count", "remote_job_count")
    )
    assert counts == [("Élmford, NW", 7, 1), ("Élmford, SE", 2, 0)]
    cards = collect_sorted_rows(places.run_resolved_location_cards(spark, place_data))
    assert [count or status for _, status, count, *_ in cards] == [
        *"77271",
        *["not_found"] * 3,
        "bad_request",
    ]


@pytest.fixture
def synonym_data(tmp_path) -> str:
    """Write skills for four occupations. 'basics' is filler; 'marine X' belongs to a different occupation than 'X'."""
    rng = random.Random(0)
    tasks = ("care", "design", "safety", "testing", "audit")
    occupation_skills = [
        [f"{topic} {task}" for task in tasks]
        for topic in ("oven", "pump", "ward", "loan")
    ]
    skills_by_link = {
        "odd": ["C++", "C#", "c", "???", "!!!", " "],
        "alone": ["oven care basics"],
        "": ["unlinked"],
    }
    for number in range(400):
        first, second, third = rng.sample(occupation_skills[number % 4], 3)
        variants = [
            first,
            f"{first} basics",
            first.replace(" ", "-"),
            f"marine {occupation_skills[(number + 1) % 4][0]}",
        ]
        skills_by_link[f"link-{number}"] = [
            rng.choices(variants, [6, 1, 1, 1])[0],
            second,
            third,
            "teamwork",
        ]
    skills_by_link |= {
        f"slip-{n}": ["oven desgin", "oven care", "oven audit"] for n in range(3)
    }
    skills_by_link |= {
        f"other-{n}": ["open design", "loan care", "loan audit"] for n in range(3)
    }
    skills_by_link["both"] = ["teamwork", "Teamwork!"]
    postings = [{"job_link": link, "job_level": "Senior"} for link in skills_by_link]
    return write_tables(
        tmp_path, job_skills=make_skill_rows(skills_by_link), job_postings=postings
    )


def test_synonym_resolution_disambiguates_similar_names_by_context(spark, synonym_data):
    rows = collect_sorted_rows(synonyms.run_skill_synonym_groups(spark, synonym_data))
    for skill, resolved, *_ in rows:
        expected = (
            skill.removesuffix(" basics")
            .replace("-", " ")
            .replace("desgin", "design")
            .replace("k!", "k")
        )
        assert resolved == expected
    assert {"open design", "marine oven care", "oven desgin", "c++", "???"} < {
        row[0] for row in rows
    }
    assert {row[2] for row in rows} == {"same", "form", "context"}


def test_resolved_skill_ranking_is_independent_of_hot_key_threshold(
    spark, synonym_data, monkeypatch
):
    baseline = collect_sorted_rows(
        synonyms.run_resolved_top_skills(spark, synonym_data)
    )
    monkeypatch.setattr(views, "BUSY_LISTS", 1)
    assert (
        collect_sorted_rows(synonyms.run_resolved_top_skills(spark, synonym_data))
        == baseline
    )


def test_skill_counts_deduplicate_synonyms_per_posting(spark, synonym_data):
    top_skills = synonyms.run_resolved_top_skills(spark, synonym_data)
    assert collect_sorted_rows(top_skills.filter("skill_rank = 1")) == [
        ("Senior", "teamwork", 401, 1)
    ]
