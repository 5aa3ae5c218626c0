"""Generate a small synthetic test dataset with data quality issues and key skew.

One movie and one user each account for a third of the ratings, and one row has hundreds of
duplicates. The malformed lines and corrupt archives are intentional.
"""

from datetime import UTC, datetime, timedelta

import numpy as np

from tests.support import make_zip_archive

GENRES = [
    "Drama",
    "Horror",
    "Comedy|Romance",
    "Romance|Comedy",
    "Dark Comedy",
    "Docudrama",
    "Drama|Drama",
    " Drama ||Thriller",
    "HORROR",
    "Crime|Film-Noir|Mystery",
    "Children",
    "",
    None,
]
TITLES = [
    None,
    "",
    "",
    "No Year",
    "Twin (1984) (2004)",
    "2301 Kettles (1968)",
    "Range (2004-2006)",
    "Wide (１９９９)",
    "Echo (2005)",
    "Echo (2005)",
    "echo (2005)",
    "Café (1990)",
    "Café (1990)",
    "\U0001f3ac Clapper (2011)",
    "～ Wave (2011)",
]
BAD_RATING_LINES = [
    None,
    "",
    " \t\r",
    "user::item::rating::time",
    "1::2::3",
    "1::2::3::4::5",
    "1,2,3,4",
    "::2::3::4",
    '"1"::2::3::4',
    "+1::2::3::4",
    "1234567890123456789::2::3::4",
    "1:::2::3::4",
    "1::٢::3::4",
    "1::2::3,5::4",
    "1::2::.5::4",
    "1::2::3.::4",
    "1::2::NaN::4",
    "1::2::0::4",
    "1::2::4.2::4",
    "1::2::5.5::4",
    "1::2::3.5000000000000000001::4",
]
UNUSUAL_RATING_LINES = [
    " 01 ::\t002 :: 03.50 :: 0004\r",
    "1::2::0.5::",
    "1::2::5.000::last week",
    "1::2::3:::4",
    "1::2::3::-4",
    "999999999999999999::2::3::1234567890123456789",
]
HOT_USER, HOT_ITEM = 11129, 40
N_USERS, N_ITEMS = 400, 160
FEED_START = datetime(2025, 1, 1, tzinfo=UTC)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all eight input tables, keyed by table name."""
    generator = _RatingGenerator(seed)
    ratings = generator.ratings(6000) + [(3, HOT_ITEM, 4.0, 1_500_000_000)] * 700
    return {
        "movies": generator.movies(),
        "ratings": ratings,
        "probe_ratings": generator.ratings(900, strangers=30) + ratings[::100] * 2,
        "rating_events": generator.events(ratings),
        "score_requests": [
            (n, *row[:2]) for n, row in enumerate(generator.ratings(300, strangers=30))
        ],
        "rating_lines": [
            (n, "only_bad.dat" if line is None else f"file_{n % 3}.dat", line)
            for n, line in enumerate(
                generator.rating_lines(200) + ["1\n::2::3::4", "1::2::3\n::4"]
            )
        ],
        "movie_lines": list(enumerate(generator.movie_lines())),
        "rating_archives": [
            (n, f"{n}.zip", content) for n, content in enumerate(generator.archives())
        ],
    }


class _RatingGenerator:
    """Generate ratings from random user and item biases and latent factors."""

    def __init__(self, seed: int):
        self.rng = np.random.default_rng(seed)
        self.user_ids = [HOT_USER, 0, -5, 2**62, *range(1, N_USERS - 3)]
        self.item_ids = [*range(N_ITEMS - 1), 2**40]
        self.users = self.rng.normal(0, 0.6, (N_USERS, 3))
        self.items = self.rng.normal(0, 0.6, (N_ITEMS, 3))

    def movies(self) -> list[tuple]:
        titles = TITLES + [
            f"Film {n} ({1930 + n * 7 % 90})" for n in range(len(TITLES), N_ITEMS)
        ]
        catalog_rows = [
            (item, title, GENRES[0 if n % 3 == 0 else n % len(GENRES)])
            for n, (item, title) in enumerate(zip(self.item_ids, titles, strict=True))
            if n % 50 != 49
        ]
        return [
            *catalog_rows,
            (7001, "Echo (2005)", "Drama"),
            (7002, "Unrated (1999)", "Western"),
        ]

    def ratings(self, n_rows: int, strangers: int = 0) -> list[tuple]:
        rows = [self._rating() for _ in range(n_rows)]
        for n in range(strangers):
            user, item, *rest = rows[n]
            rows[n] = (9000 + n, item, *rest) if n % 2 else (user, 7000 + n % 3, *rest)
        edge_cases = [
            (0, None),
            (1, None),
            (3, None),
            (3, 0),
            (3, -1),
            (3, 4102444799),
            (3, 4102444800),
        ]
        edge_cases += [
            (2, value) for value in (None, 0.0, -1.0, 3.3, 5.5, 99.0, float("nan"))
        ]
        for n, (column, value) in enumerate(edge_cases * 3, start=strangers):
            rows[n] = (*rows[n][:column], value, *rows[n][column + 1 :])
        return [*rows, (None, None, None, None), (1, 1, float("nan"), None)]

    def events(self, history: list[tuple]) -> list[tuple]:
        start = int(FEED_START.timestamp())
        rows = self.ratings(700, strangers=30)
        rows[100:] = [
            (*row[:3], start + 21_600 * int(self.rng.integers(40)))
            for row in rows[100:]
        ]
        rows += [(user, item, 1.5, ts) for user, item, _, ts in history[:90]]
        events = [
            (
                n,
                *row,
                FEED_START + timedelta(seconds=float(self.rng.uniform(0, 9 * 86_400))),
            )
            for n, row in enumerate(rows)
        ]
        return events + events[::9] + [events[200]] * 400

    def rating_lines(self, n_lines: int) -> list[str | None]:
        generated_lines = ["::".join(map(str, self._rating())) for _ in range(n_lines)]
        return (
            generated_lines
            + generated_lines[:5]
            + UNUSUAL_RATING_LINES
            + BAD_RATING_LINES
        )

    def movie_lines(self) -> list[str | None]:
        return [
            *(
                f"{item}::{title or ''}::{genres or ''}"
                for item, title, genres in self.movies()
            ),
            None,
            "",
            "id::title::genres",
            "::Nameless (1999)::Drama",
            " 020 ::Corrected (2001):: Drama ",
            '21::"Great Film (1995)::Drama',
            "22::A (2000)::B::C",
            "23::No Genre (2001)",
            "24",
            "8000::First (2020)::Horror",
            "8000::Second (2021)::Horror",
        ]

    def archives(self) -> list[bytes | None]:
        def encode_lines(lines: list[str | None], line_ending: str) -> bytes:
            return line_ending.join(line or "" for line in lines).encode()

        movie_lines = self.movie_lines()
        invalid_utf8 = b"\n25::Caf\xe9 (1977)::\n"
        valid_archives = [
            make_zip_archive(
                [
                    (
                        f"{folder}ratings.dat",
                        encode_lines(self.rating_lines(700), line_ending),
                    ),
                    (
                        f"{folder}movies.dat",
                        encode_lines(movie_lines[n::3], line_ending) + invalid_utf8,
                    ),
                    ("old_ratings.dat", "1::1::1::1"),
                ]
            )
            for n, (folder, line_ending) in enumerate(
                [("", "\n"), ("a/", "\r\n"), ("a/b/", "\r")]
            )
        ]
        return [
            *valid_archives,
            valid_archives[0],
            None,
            b"not a zip",
            valid_archives[1][:-40],
            make_zip_archive([("ratings.dat", "")]),
        ]

    def _rating(self) -> tuple:
        user = 0 if self.rng.random() < 1 / 3 else int(N_USERS * self.rng.random() ** 3)
        item = (
            HOT_ITEM
            if self.rng.random() < 1 / 3
            else int(N_ITEMS * self.rng.random() ** 2)
        )
        (user_bias, *user_factors), (item_bias, *item_factors) = (
            self.users[user],
            self.items[item],
        )
        raw_rating = self.rng.normal(
            3.1 + user_bias + item_bias + np.dot(user_factors, item_factors), 0.5
        )
        rating = float(np.clip(np.rint(2 * raw_rating) / 2, 0.5, 5))
        ts = int(self.rng.integers(1.3e9, 1.7e9))
        return self.user_ids[user], self.item_ids[item], rating, ts
