"""Column names, types and declared rules of the five catalogue tables."""

from __future__ import annotations

from dataclasses import dataclass, field

FILMS = "films"
PEOPLE = "people"
GENRES = "genre_names"
FILM_CAST = "film_cast"
FILM_GENRE = "film_genre"
CATALOG_TABLES = (FILMS, PEOPLE, GENRES, FILM_CAST, FILM_GENRE)

# The films columns in table order.
FILM_COLUMNS = ("id", "title", "popularity", "vote_average", "runtime", "budget",
                "revenue", "overview", "release_date", "success")

FILM_TYPES = {
    "id": "int", "title": "string", "popularity": "float", "vote_average": "decimal(3,1)",
    "runtime": "smallint", "budget": "bigint", "revenue": "bigint", "overview": "string",
    "release_date": "date", "success": "boolean",
}

# The four allowed gender labels, in code order 0, 1, 2, 3.
GENDER_LABELS = ("Not set", "Female", "Male", "Non-binary")

# The film features the success model uses.
SUCCESS_FEATURES = ("popularity", "vote_average", "runtime", "budget")


@dataclass(frozen=True)
class Rule:
    """A named row rule; ``sql`` is a boolean Spark SQL expression.  NULL passes."""
    name: str
    sql: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    rules: tuple[Rule, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    references: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent table, parent column)

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.columns)

    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


FILMS_SPEC = TableSpec(
    FILMS,
    tuple((c, "bigint" if c == "id" else FILM_TYPES[c]) for c in FILM_COLUMNS),
    key=("id",), not_null=("id", "title"),
    rules=(Rule("vote_average", "vote_average BETWEEN 0 AND 10"),
           Rule("runtime", "runtime >= 0"),
           Rule("budget", "budget >= 0"),
           Rule("revenue", "revenue >= 0")),
)
PEOPLE_SPEC = TableSpec(
    PEOPLE,
    (("id", "bigint"), ("name", "string"), ("age", "smallint"), ("gender", "string"),
     ("popularity", "float")),
    key=("id",), not_null=("id", "name"),
    rules=(Rule("age", "age BETWEEN 0 AND 150"),
           Rule("gender", "gender IN ('Not set', 'Female', 'Male', 'Non-binary')")),
)
GENRES_SPEC = TableSpec(
    GENRES, (("id", "bigint"), ("name", "string")),
    key=("id",), not_null=("id", "name"), unique=(("name",),),
)
FILM_CAST_SPEC = TableSpec(
    FILM_CAST, (("movie_id", "bigint"), ("actor_id", "bigint")),
    key=("movie_id", "actor_id"), not_null=("movie_id", "actor_id"),
    references=(("movie_id", FILMS, "id"), ("actor_id", PEOPLE, "id")),
)
FILM_GENRE_SPEC = TableSpec(
    FILM_GENRE, (("movie_id", "bigint"), ("genre_id", "bigint")),
    key=("movie_id", "genre_id"), not_null=("movie_id", "genre_id"),
    references=(("movie_id", FILMS, "id"), ("genre_id", GENRES, "id")),
)

# Parents before children: the order for inserts (deletes go the other way).
SPECS = {s.name: s for s in (FILMS_SPEC, PEOPLE_SPEC, GENRES_SPEC, FILM_CAST_SPEC, FILM_GENRE_SPEC)}
INSERT_ORDER = (FILMS, PEOPLE, GENRES, FILM_CAST, FILM_GENRE)
