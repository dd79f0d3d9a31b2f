"""Test match scores against injected duplicates. All personal data is synthetic."""

import random
import string
from datetime import datetime, timedelta
from itertools import combinations, count

import pytest

from rollbook.operators import joins, similarity
from rollbook.plans.linkage import profiles
from rollbook.plans.linkage.names import find_fuzzy_name_matches
from rollbook.plans.linkage.scores import person_match_scores
from rollbook.sql import sql_for
from tests.support import to_multiset, make_df, make_rows, run_sql, write_tables


class SyntheticPopulation:
    """Families sharing a surname, address and phone, with duplicate records for some members."""

    def __init__(self, families):
        self.draw, self.ids = random.Random(5), count(1)
        self.persons, self.duplicates = {}, set()
        first_names = [self.word() for _ in range(60)]
        surnames = [self.word() for _ in range(150)]
        for family in range(families):
            address = "1 Hall Rd" if family % 3 == 0 else f"{family} Elm St"
            shared = {
                "last": self.draw.choice(surnames),
                "home": address,
                "phone": self.digits(10),
            }
            for first in self.draw.sample(first_names, self.draw.choice([1, 1, 2, 3])):
                dob = datetime(1995, 1, 1) + timedelta(self.draw.randrange(1500))
                personal = {
                    "first": first,
                    "born": dob,
                    "ssn": self.digits(9),
                    "mail": self.word(),
                }
                original_id = self.add(shared | personal)
                if self.draw.random() < 0.08:
                    self.duplicates.add(
                        (original_id, self.add(self.retyped(shared | personal)))
                    )

    def add(self, person):
        person_id = next(self.ids)
        self.persons[person_id] = person
        return person_id

    def word(self):
        return "".join(self.draw.choices(string.ascii_lowercase, k=7))

    def digits(self, length):
        return "".join(self.draw.choices(string.digits, k=length))

    def retyped(self, person):
        mutations = {
            "first": (0.3, person["first"][:-1]),
            "last": (0.2, person["last"].upper() + "e"),
            "born": (0.1, None),
            "ssn": (0.4, self.draw.choice([None, "000000000"])),
            "mail": (0.7, self.word()),
            "home": (0.5, f"{self.digits(5)} Oak St"),
            "phone": (0.5, self.digits(10)),
        }
        return person | {
            k: v for k, (rate, v) in mutations.items() if self.draw.random() < rate
        }

    def write(self, folder, nameless=()):
        def build_rows(get_fields):
            return [
                {"person_id": n, **get_fields(person)}
                for n, person in self.persons.items()
            ]

        names = build_rows(lambda p: {"first_name": p["first"], "last_name": p["last"]})
        return write_tables(
            folder,
            person_names=[row for row in names if row["person_id"] not in nameless],
            person_bio=build_rows(lambda p: {"birth_date": p["born"], "ssn": p["ssn"]}),
            addresses=build_rows(lambda p: {"line1": p["home"], "zip": "00501"}),
            phones=build_rows(lambda p: {"phone_number": p["phone"]}),
            emails=build_rows(
                lambda p: {"email": p["mail"] and f"{p['mail']}@example.com"}
            ),
        )


def get_likely_matches(rows):
    return {(row.person_a, row.person_b) for row in rows if row.match_probability > 0.5}


def test_distinguishes_duplicates_from_relatives_and_name_collisions(spark, tmp_path):
    population = SyntheticPopulation(families=1500)
    rows = person_match_scores(spark, population.write(tmp_path)).collect()
    true_positives = get_likely_matches(rows) & population.duplicates
    assert len(rows) > 4 * len(population.duplicates)
    assert len(true_positives) >= 0.97 * len(get_likely_matches(rows))
    assert len(true_positives) >= 0.95 * len(population.duplicates)


def test_exact_duplicates_produce_linear_number_of_pairs(spark, tmp_path):
    population = SyntheticPopulation(families=300)
    duplicate_ids = {population.add(population.persons[1]) for _ in range(300)}
    rows = person_match_scores(spark, population.write(tmp_path)).collect()
    assert {(1, person_id) for person_id in duplicate_ids} <= {row[:2] for row in rows}
    assert sum(row.person_b in duplicate_ids for row in rows) <= 2 * len(duplicate_ids)


def test_blocks_larger_than_ten_keep_all_pairs_and_comparison_levels(spark, tmp_path):
    population = SyntheticPopulation(families=200)
    groups = {}
    for size in (10, 11, 60):
        shared = {
            "first": population.word(),
            "last": population.word(),
            "born": datetime(1990, 1, size // 2),
        }
        shared |= {"mail": population.word(), "phone": None}
        ssns = [
            f"9000{size}001",
            f"9000{size}002",
            *(population.digits(9) for _ in range(size - 2)),
        ]
        groups[size] = [
            population.add(shared | {"ssn": n, "home": f"{n} Ash St"}) for n in ssns
        ]
    scores = {
        row[:2]: row
        for row in person_match_scores(spark, population.write(tmp_path)).collect()
    }

    for members in groups.values():
        assert set(combinations(members, 2)) <= scores.keys()
        levels = scores[members[0], members[1]][3:]
        assert levels == ("same", "same", "same", "close", "same", None, "different")
    small_block_score, large_block_score = (
        scores[tuple(groups[size][2:4])].match_probability for size in (10, 60)
    )
    assert small_block_score > large_block_score


def test_candidate_pairs_need_no_exact_name_match_at_any_block_size(spark, tmp_path):
    population, expected = SyntheticPopulation(families=300), {}
    days = count()

    def make_random_person():
        words = {field: population.word() for field in ("first", "last", "mail")}
        numbers = {
            "ssn": None,
            "phone": population.digits(10),
            "home": f"{population.digits(6)} Fir St",
        }
        return words | numbers | {"born": datetime(1970, 1, 1) + timedelta(next(days))}

    def add_pair(person, shared_fields, **overrides):
        other = (
            make_random_person()
            | {field: person[field] for field in shared_fields}
            | overrides
        )
        return population.add(person), population.add(other)

    def add_typo_pair(*shared_fields):
        # Synthetic typos: one edit in the first name, two in the last name.
        person = make_random_person()
        return add_pair(
            person, shared_fields, first=person["first"][1:], last=person["last"] + "ez"
        )

    attributes = ("born", "mail", "phone", "home")
    for attribute in attributes:
        expected[f"typos, {attribute}"] = {add_typo_pair(attribute)}
    for name in ("first", "last"):
        expected[f"mail, {name}"] = {add_pair(make_random_person(), ["mail", name])}
    missing_name_pairs = {
        fields: add_pair(make_random_person(), fields)
        for fields in combinations(attributes, 2)
    }
    for fields, pair in missing_name_pairs.items():
        shared = {
            field: value
            for field, value in make_random_person().items()
            if field in fields
        }
        block = [population.add(make_random_person() | shared) for _ in range(12)]
        expected |= {
            f"no name, {fields}": {pair},
            f"crowd, {fields}": set(combinations(block, 2)),
        }
    typo_pair = add_typo_pair("born", "mail")
    address_only_pair = add_pair(make_random_person(), ["home"])
    source = population.write(
        tmp_path, nameless={b for _, b in missing_name_pairs.values()}
    )
    scores = {row[:2]: row for row in person_match_scores(spark, source).collect()}

    assert [
        case for case, pairs in expected.items() if not pairs <= scores.keys()
    ] == []
    assert scores[typo_pair][3:8] == ("close", "close", "same", None, "same")
    assert scores[missing_name_pairs["born", "mail"]][3:8] == (
        None,
        None,
        "same",
        None,
        "same",
    )
    assert typo_pair in get_likely_matches(scores.values())
    assert address_only_pair not in scores


def test_fuzzy_name_matches_equal_brute_force_results(spark):
    rng = random.Random(3)
    blocks = [0] * 400 + [1] * 30

    def generate_names():
        return ["".join(rng.choices("abcd", k=rng.randint(1, 7))) for _ in blocks]

    members = list(range(len(blocks)))
    persons_df = make_df(
        spark,
        block=blocks,
        member=members,
        first_name=generate_names(),
        last_name=generate_names(),
    )
    pairs_df = (
        persons_df.alias("a")
        .join(persons_df.alias("b"), "block")
        .filter("a.member < b.member")
    )
    for name in ("first_name", "last_name"):
        pairs_df = pairs_df.filter(f"levenshtein(a.{name}, b.{name}) <= 2")
    expected = {tuple(row) for row in pairs_df.select("a.member", "b.member").collect()}
    actual = {
        tuple(sorted(row)) for row in find_fuzzy_name_matches(persons_df, 2).collect()
    }
    assert expected and actual == expected


def test_surname_search_is_not_repeated_per_misspelling(spark, monkeypatch):
    # The typos are synthetic.
    population = SyntheticPopulation(families=0)
    surnames = ["novak"] * 200 + [f"novak{c}" for c in "abcdefghijkl"]
    first_names = [population.word() for _ in range(199)] + ["ann"] * 13
    members = list(range(len(surnames)))
    persons_df = make_df(
        spark,
        block=[0] * len(members),
        member=members,
        first_name=first_names,
        last_name=surnames,
    )
    input_counts = []
    original_signatures = similarity._signatures

    def signatures_spy(texts_df, max_edits):
        input_counts.append(texts_df.count())
        return original_signatures(texts_df, max_edits)

    monkeypatch.setattr(similarity, "_signatures", signatures_spy)
    actual = {
        tuple(sorted(row)) for row in find_fuzzy_name_matches(persons_df, 2).collect()
    }
    assert actual == set(combinations(members[199:], 2))
    assert sum(input_counts) <= 2 * len(members)


def test_large_block_pairs_are_scored_once_and_never_joined(
    spark, tmp_path, monkeypatch
):
    population = SyntheticPopulation(families=30)
    shared = {
        "born": datetime(1990, 1, 1),
        "mail": "none",
        "home": "1 Hall Rd",
        "phone": None,
    }
    persons = (
        {
            "first": population.word(),
            "last": population.word(),
            "ssn": population.digits(9),
        }
        for _ in range(80)
    )
    block = [population.add(shared | person) for person in persons]
    pair_counts = []
    original_join = joins._join
    id_columns = {"a", "b", "person_id"}

    def join_spy(left_df, right_df, on, how):
        pair_counts.extend(
            df.count()
            for df in (left_df, right_df)
            if len(id_columns & {*df.columns}) > 1
        )
        return original_join(left_df, right_df, on, how)

    monkeypatch.setattr(joins, "_join", join_spy)
    monkeypatch.setattr(similarity, "TILE_SIDE", 32)
    rows = person_match_scores(spark, population.write(tmp_path)).collect()
    assert sorted(row[:2] for row in rows if row.person_a in block) == [
        *combinations(block, 2)
    ]
    assert max(pair_counts) <= len(population.persons)


def test_scores_match_with_and_without_inline_profiles(spark, tmp_path, monkeypatch):
    rng, ids = random.Random(7), range(60)

    def make_text(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    def build_rows(get_fields, max_rows=3):
        return [
            {"person_id": n, **get_fields()}
            for n in ids
            for _ in range(rng.randint(0, max_rows))
        ]

    def make_bio():
        dob = datetime(1990, rng.randint(1, 3), rng.randint(1, 3))
        return {"birth_date": dob, "ssn": "900123" + make_text("123", 3)}

    tables = {
        "person_names": build_rows(
            lambda: {
                "first_name": make_text("abé", 5),
                "last_name": make_text("ab李", 5),
            }
        ),
        "person_bio": build_rows(make_bio, max_rows=1),
        "addresses": build_rows(
            lambda: {"line1": f"{make_text('1234', 2)} Elm St", "zip": "00501"}
        ),
        "phones": build_rows(
            lambda: {"phone_number": "2025550" + make_text("1234", 3)}
        ),
        "emails": build_rows(lambda: {"email": f"{make_text('abc', 3)}@example.com"}),
    }
    tables["emails"] += [row | {"person_id": 0} for row in tables["emails"]]
    tables["phones"] += [row | {"person_id": 0} for row in tables["phones"][::2]]
    source = write_tables(tmp_path, **tables)
    inline_scores = to_multiset(person_match_scores(spark, source))
    monkeypatch.setattr(profiles, "MAX_CARD_TRAITS", 0)
    assert inline_scores and inline_scores == to_multiset(
        person_match_scores(spark, source)
    )


def test_former_names_match_and_missing_email_is_not_a_mismatch(spark, tmp_path):
    names = [
        (1, "Ann", "Lee", "N"),
        (1, "Ann", "Novak", None),
        (2, "Anne", "Lee", None),
    ]
    source = write_tables(
        tmp_path,
        person_names=make_rows("person_id first_name last_name change_ind", *names),
        person_bio=[
            {"person_id": person, "birth_date": datetime(1990, 1, 1)}
            for person in (1, 2)
        ],
        emails=[{"person_id": 1, "email": "ann@example.com"}],
    )
    [row] = person_match_scores(spark, source).collect()
    assert row[3:] == ("close", "same", "same", None, None, None, None)


def test_similar_names_with_same_birth_date_and_ssn_score_high(spark, sample):
    _, pairs = run_sql(sample, sql_for("duplicate_person_pairs"))
    ssn_matches = {(a, b) for a, b, _, same_ssn in pairs if same_ssn}
    assert ssn_matches and ssn_matches <= get_likely_matches(
        person_match_scores(spark, sample).collect()
    )


@pytest.mark.parametrize("tables", ["messy", "empty"])
def test_each_pair_has_one_probability(spark, request, tables):
    rows = person_match_scores(spark, request.getfixturevalue(tables)).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    assert all(
        row.person_a < row.person_b and 0 <= row.match_probability <= 1 for row in rows
    )
