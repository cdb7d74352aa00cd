"""A small, random, fully synthetic contest dataset with many nulls, ties, duplicates and malformed values."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta, timezone
from decimal import Decimal

from fieldtally import schemas
from fieldtally.schemas import RANK_COLUMNS, TAXON_RANKS
from tests.support import at

LOGINS = ["field_station"] * 5 + [
    "ana",
    "Ana",
    " ana ",
    "ben",
    "éva",
    "ÉVA",
    "cy",
    "di",
    "",
]
NAMES = ["Ana", "ana", " Ana", "Éva", "Zed", "Ａ", "\U0001f40d", ""]
PEOPLE = [f"p{i}" for i in range(24)]
RUNS = [f"run{i}" for i in range(7)]
GRADES = ["research", "research", "Research", "needs_id", "casual", ""]
LATITUDES = [9.7, 9.8, 9.8, 9.8, 9.8001, 9.81, 10.0, 10.01, 0.0, -84.0, 91.0]
LONGITUDES = [-84.2, -84.0, -84.0, -84.0, -84.0001, -84.01, -83.5, -83.49, 0.0, 180.0]
EDGE_CASE_LOCATIONS = [" 9.9N , -84x", "1,2,3", "", "9e999,.5"]
EMAILS = ["", "  ", "unknown@accounts.invalid", "UNKNOWN@accounts.invalid"] + [
    f"{name}{i}@x.example" for name in ("éva", "Éva", " éva") for i in range(7)
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    '{"error":"busy"}',
    '{"results":7}',
]


class EdgeCaseGenerator:
    """Generates rows for every input table. Output is deterministic for a given seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> list[tuple[schemas.Table, list]]:
        sample = self.random.sample
        return [
            (
                schemas.OBSERVATION_PAGES,
                self.repeated([self.page(n) for n in range(60)]),
            ),
            (schemas.OBSERVATIONS, [self.observation(n) for n in range(-5, 400)]),
            (schemas.CONFIG_FILTERS, [self.config(True), self.config(False)]),
            (
                schemas.SCORE_RUNS,
                [(run_id, self.time(), self.time(), 5) for run_id in RUNS],
            ),
            (schemas.TRIP_WINDOWS, self.windows()),
            (
                schemas.ROSTER,
                [self.person(person_id) for person_id in sample(PEOPLE, 20)],
            ),
            (
                schemas.STUDENT_IDENTITIES,
                self.repeated([self.identity() for _ in range(40)]),
            ),
            (
                schemas.DAILY_SCORES,
                self.repeated([self.daily_score() for _ in range(200)]),
            ),
            (schemas.SCORE_ENTRIES, self.repeated([self.entry() for _ in range(200)])),
            (schemas.SIGNUPS, [self.signup(user_id) for user_id in sample(PEOPLE, 20)]),
            (
                schemas.ACCOUNTS,
                [self.account(user_id) for user_id in sample(PEOPLE, 12)],
            ),
            (schemas.ACCOUNT_UPDATES, self.repeated([self.call(n) for n in range(40)])),
            (schemas.LISTINGS, [self.listing(n) for n in range(40)]),
            (
                schemas.LISTING_PAGES,
                self.repeated([self.listing_page(n) for n in range(150)]),
            ),
            (
                schemas.IDENTIFICATIONS,
                self.repeated(list(map(self.identification, range(9_000)))),
            ),
            (
                schemas.TAXON_RECORDS,
                self.repeated([self.taxon_record(n) for n in range(600)]),
            ),
        ]

    def maybe(self, values):
        return None if self.random.random() < 0.12 else self.random.choice(values)

    def some(self, factory, max_size: int) -> list:
        return [
            self.maybe([factory()]) for _ in range(self.random.randint(0, max_size))
        ]

    def sparse(self, **fields) -> dict:
        return {
            key: value for key, value in fields.items() if self.random.random() > 0.08
        }

    def repeated(self, rows: list) -> list:
        return self.random.sample(
            rows + rows[::7] + rows[:1] * 9, len(rows) + len(rows[::7]) + 9
        )

    def flag(self):
        return self.maybe([True, False, False])

    def day(self):
        return self.maybe(
            [date(2025, 11, day) for day in (7, 8, 9, 10, 10, 11, 14, 16, 17)]
        )

    def moment(self):
        days = self.random.choice([0, 1, 2, 8, 9])
        minutes = self.random.choice([0, 0, 10, 70, 131])
        return at("2025-11-08") + timedelta(days=days, minutes=minutes)

    def time(self):
        return self.maybe([self.moment()])

    def time_text(self):
        tz = timezone(timedelta(minutes=self.random.choice([0, -360, 330])))
        shift_seconds = self.random.choice([0, 0, -30, -30.001, 259_200])
        timestamp = self.moment() + timedelta(seconds=shift_seconds)
        with_offset = timestamp.astimezone(tz).isoformat()
        without_offset = timestamp.isoformat()[:19]
        return self.maybe([with_offset] * 6 + [without_offset, "", "soon"])

    def day_text(self):
        return self.maybe([str(self.day() or "")])

    def points(self):
        return self.maybe(
            [Decimal(text) for text in ("0", "0.5", "1", "1.25", "2.499999", "-1.5")]
        )

    def field_values(self) -> list:
        def make_field_value():
            name = self.maybe(["Stage", " stage", "É"])
            value = self.maybe(["Egg ", "egg", ""])
            return self.sparse(field_id=1, name=name, value=value)

        return self.some(make_field_value, 3)

    def document(self, obs_id) -> dict:
        def make_ancestor():
            rank = self.maybe(TAXON_RANKS)
            name = self.maybe(NAMES)
            return self.sparse(id=self.maybe(range(900)), rank=rank, name=name)

        latitude = self.maybe(LATITUDES)
        longitude = self.maybe(LONGITUDES)
        point = [longitude, latitude]
        count_fields = (
            "cached_votes_total",
            "faves_count",
            "num_identification_agreements",
        )
        taxon = self.sparse(
            id=self.maybe(range(16)),
            name=self.maybe(NAMES),
            rank=self.maybe(["species", "genus", ""]),
            rank_level=self.maybe([0, 10, 33.5]),
            ancestors=self.maybe([self.some(make_ancestor, 4)]),
        )
        return self.sparse(
            id=obs_id,
            created_at=self.time_text(),
            updated_at=self.time_text(),
            observed_on=self.day_text(),
            observed_on_details=self.maybe([self.sparse(date=self.day_text())]),
            time_observed_at=self.time_text(),
            user=self.maybe(
                [self.sparse(id=self.maybe(range(5)), login=self.maybe(LOGINS))]
            ),
            taxon=self.maybe([taxon]),
            quality_grade=self.maybe(GRADES),
            location=self.maybe([f"{latitude},{longitude}", *EDGE_CASE_LOCATIONS]),
            geojson=self.maybe(
                [{"coordinates": self.maybe([point, point, [*point, 1.0], []])}]
            ),
            latitude=latitude,
            longitude=longitude,
            **{name: self.maybe(range(3)) for name in count_fields},
            captive=self.flag(),
            photos=self.some(
                lambda: self.sparse(url=self.maybe(["a/square.b/square.c", ""])), 2
            ),
            sounds=self.maybe([self.some(lambda: "call.wav", 2)]),
            ofvs=self.maybe([self.field_values()]),
            description='said "{\\"id\\": 1}"\n',
        )

    def page(self, page_id: int) -> tuple:
        results = self.some(lambda: self.document(self.random.randrange(360, 440)), 14)
        malformed_results = self.random.choice(
            [[], [], [], [4, "text", [], {"id": "7"}]]
        )
        body = json.dumps(
            {"results": malformed_results + results}, indent=self.maybe([None, None, 1])
        )
        body = self.random.choice(
            [body] * 12 + [body[:-2], self.random.choice(MALFORMED_BODIES)]
        )
        project = self.maybe(
            ["ridge-survey", "ridge-survey", "Ridge-survey", "", "marsh"]
        )
        return (page_id, self.moment(), project, body)

    def observation(self, obs_id: int) -> dict:
        raw_json = json.dumps(self.document(obs_id))
        return {
            "inat_obs_id": obs_id,
            "user_id": self.maybe([0, obs_id, obs_id, obs_id // 399]),
            "user_login": self.maybe(LOGINS),
            "observed_on": self.day(),
            **{
                f"{event}_at": self.time()
                for event in ("observed", "created", "updated")
            },
            "time_observed_at": self.time(),
            "latitude": self.maybe(LATITUDES),
            "longitude": self.maybe(LONGITUDES),
            "taxon_id": self.maybe([1] * 8 + [*range(16)]),
            "taxon_name": self.maybe(NAMES),
            **{column: self.maybe(["A", "a"]) for column in RANK_COLUMNS},
            "quality_grade": self.maybe(GRADES),
            "is_research": self.maybe([True, False, None]),
            "photo_count": self.maybe(range(3)),
            "is_captive": self.flag(),
            "ofvs": self.maybe(
                [json.dumps(self.field_values()), '[3,{"name":"É"}]', "[{", "{}"]
            ),
            "raw_json": self.random.choice(
                [raw_json, raw_json, raw_json[:-1], "{}", "[]"]
            ),
        }

    def config(self, is_active: bool) -> tuple:
        bounds = (date(2025, 11, 9), date(2025, 11, 16), 9.7, -84.2, 10.0, -83.5)
        return (is_active, "TRIP", *(self.maybe([bound]) for bound in bounds))

    def windows(self) -> list[tuple]:
        day_ranges = {
            "main": (9, 16),
            "Main": (1, 9),
            "day": (10, 10),
            "reversed": (11, 8),
            "": (2, 3),
        }
        return [
            (key, date(2025, 11, start), date(2025, 11, end))
            for key, (start, end) in day_ranges.items()
        ]

    def person(self, person_id: str) -> tuple:
        return (
            person_id,
            self.maybe(NAMES),
            self.maybe(LOGINS + PEOPLE),
            self.flag(),
            self.flag(),
        )

    def identity(self) -> tuple:
        provider = self.maybe(["inat", "inat", "inat", "INAT"])
        login = self.maybe(LOGINS + [f"own{i}" for i in range(40)])
        return (self.maybe(PEOPLE), provider, login, self.maybe([True, True, False]))

    def daily_score(self) -> tuple:
        person_id = self.maybe(PEOPLE)
        other_ids = (
            self.maybe([person_id, None, self.maybe(PEOPLE)]) for _ in range(2)
        )
        return (self.day(), person_id, *other_ids, self.points())

    def entry(self) -> tuple:
        count_keys = ("D", "O", "U", "RG", "rg", "assists_count")
        counts = {key: self.maybe([0, 2, "3"]) for key in count_keys}
        sums = {
            key: self.maybe([1, 0.125, "2.5"]) for key in ("novelty_sum", "rarity_sum")
        }
        breakdown = json.dumps(self.sparse(**counts, **sums, before={"D": 9}))
        raw_breakdown = self.maybe(
            [breakdown] * 5 + [breakdown[:-1], f"[{breakdown}]", "{}"]
        )
        return (
            self.maybe([*RUNS, "lost"]),
            self.maybe(PEOPLE),
            self.points(),
            raw_breakdown,
        )

    def signup(self, user_id: str) -> tuple:
        metadata = self.sparse(
            email=self.maybe(EMAILS), provider=self.maybe(["sso", ""])
        )
        raw_metadata = self.maybe(
            [json.dumps(metadata)] * 3 + ['{"Provider":"sso"}', "[]", "{"]
        )
        return (
            user_id,
            self.maybe([None, self.maybe(EMAILS)]),
            raw_metadata,
            self.time(),
        )

    def account(self, user_id: str) -> tuple:
        return (user_id, self.maybe(EMAILS), "sso", self.moment(), self.moment())

    def call(self, update_id: int) -> tuple:
        return (
            update_id,
            self.maybe(PEOPLE),
            self.maybe(EMAILS),
            self.maybe(["sso"]),
            self.moment(),
        )

    def listing(self, listing_id: int) -> tuple:
        bounds = (self.random.choice([bound, None]) for bound in self.config(True)[2:])
        since = self.random.choice([None] * 5 + [self.moment()])
        return (listing_id, self.moment(), 4, self.maybe(LOGINS), *bounds, since)

    def listing_page(self, page_id: int) -> tuple:
        def make_result():
            return {
                "id": self.random.randrange(420),
                "user": {"id": self.random.randrange(420)},
            }

        body = json.dumps({"results": self.some(make_result, 4)})
        body = self.random.choice(
            [body] * 8 + [body[:-2], self.random.choice(MALFORMED_BODIES)]
        )
        return (
            page_id,
            self.random.randrange(42),
            self.random.randint(1, 3),
            self.moment(),
            body,
        )

    def identification(self, identification_id: int) -> tuple:
        taxon_id = self.maybe([1] * 8 + [*range(16)])
        return (
            identification_id,
            self.maybe(range(-5, 410)),
            self.maybe(LOGINS),
            taxon_id,
            self.flag(),
            None,
        )

    def taxon_record(self, record_id: int) -> tuple:
        taxon_id = self.maybe(range(8))
        months = [5] if taxon_id == 3 else [1, 11, 11, 12]
        observed_on = self.maybe([date(2020, month, 1) for month in months])
        latitude = self.maybe([40.0] if taxon_id == 2 else LATITUDES)
        return (record_id, taxon_id, observed_on, latitude, self.maybe(LONGITUDES))
