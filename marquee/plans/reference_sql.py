r"""Reference SQL (DuckDB dialect) stating what queries return.

Each statement reads the source tables as views named after them (titles,
people, ratings, ...). Tests run the Spark query and its statement on the
same small tables and compare the rows. Shared pieces are common table
expressions: the dimension CTEs rebuild every dimension, and ``FACT_CTES``
rebuilds the title fact on top of them.

Dialect notes: ``trim(x, ' ')`` trims spaces only; ordering is binary with
explicit NULLS FIRST; lambdas use the ``lambda x: ...`` form.
"""

from __future__ import annotations

# A value that is digits only, read as INTEGER (NULL otherwise).
def _digits_int(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, '^[0-9]+$') THEN TRY_CAST({col} AS INTEGER) END)"


def _strict_int(col: str) -> str:
    t = f"trim({col}, ' ')"
    return f"(CASE WHEN regexp_matches({t}, '^-?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END)"


def _age_band(by: str) -> str:
    return (f"(CASE WHEN {by} IS NULL THEN 'Desconocido' WHEN 2025 - {by} <= 17 THEN 'Menor de edad' "
            f"WHEN 2025 - {by} <= 30 THEN 'Joven' WHEN 2025 - {by} <= 60 THEN 'Adulto' ELSE 'Adulto mayor' END)")


def _reputation(w: str) -> str:
    return (f"(CASE WHEN {w} IS NULL OR {w} <= 0 THEN 'Desconocido' WHEN {w} = 1 THEN 'Poco conocido' "
            f"WHEN {w} BETWEEN 2 AND 3 THEN 'Algo conocido' WHEN {w} BETWEEN 4 AND 10 THEN 'Conocido' "
            f"WHEN {w} BETWEEN 11 AND 20 THEN 'Muy conocido' ELSE 'Estrella consagrada' END)")


def _label(col: str) -> str:
    t = f"trim({col}, ' ')"
    return f"(CASE WHEN {col} IS NULL OR {t} = '' OR {t} = 'Desconocido' THEN 'Desconocido' ELSE {t} END)"


def _company_label(col: str) -> str:
    t = f"trim({col}, ' ')"
    return f"(CASE WHEN {col} IS NULL OR {t} = '' OR lower({t}) = 'desconocido' THEN 'Desconocido' ELSE {col} END)"


def _award_tokens(col: str) -> str:
    return f"list_transform(string_split(regexp_replace({col}, '[\\[\\]'']', '', 'g'), ','), lambda x: trim(x, ' '))"


TYPED_TITLES = f"""
SELECT tconst,
       {_strict_int('runtimeMinutes')} AS runtime,
       {_strict_int('awards')} AS wins,
       {_strict_int('nominations')} AS nominations,
       {_strict_int('startYear')} AS start_year,
       {_strict_int('endYear')} AS end_year,
       CASE isAdult WHEN '1' THEN true WHEN '0' THEN false END AS is_adult
FROM titles
"""

TITLES_WITH_RATINGS = """
SELECT t.tconst,
       CASE WHEN regexp_matches(r.averageRating, '^[0-9]+(\\.[0-9]+)?$') THEN CAST(r.averageRating AS FLOAT) END AS rating,
       CASE WHEN regexp_matches(r.numVotes, '^[0-9]+$') THEN TRY_CAST(r.numVotes AS INTEGER) END AS votes
FROM titles t LEFT JOIN ratings r ON t.tconst = r.tconst
"""

TITLE_TYPE_KEYS = "SELECT tconst, CASE WHEN titleType = 'tvSeries' THEN 2 ELSE 1 END AS type_key FROM titles"

PLATFORM_FLAGS_CTE = """
flags AS (
  SELECT tconst, bool_or(platform = 'Netflix') AS n, bool_or(platform = 'PrimeVideo') AS p,
         bool_or(platform = 'AppleTVPlus') AS a
  FROM catalog_entries WHERE tconst IS NOT NULL GROUP BY tconst
),
platform_keys AS (
  SELECT t.tconst, coalesce(f.n, false) AS in_netflix, coalesce(f.p, false) AS in_prime,
         coalesce(f.a, false) AS in_apple,
         CASE coalesce(f.n, false)::INT + coalesce(f.p, false)::INT + coalesce(f.a, false)::INT
           WHEN 0 THEN 1
           WHEN 1 THEN CASE WHEN f.n THEN 3 WHEN f.p THEN 4 ELSE 5 END
           ELSE 2 END AS platform_key
  FROM titles t LEFT JOIN flags f ON t.tconst = f.tconst
)"""

TITLE_PLATFORM_KEY = f"WITH {PLATFORM_FLAGS_CTE} SELECT * FROM platform_keys"

GENRE_TOKENS = """
SELECT tconst, CAST(pos AS INTEGER) AS pos, trim(g, ' ') AS genre
FROM (SELECT tconst, unnest(string_split(genres, ',')) AS g,
             generate_subscripts(string_split(genres, ','), 1) AS pos
      FROM titles WHERE genres IS NOT NULL)
"""

TITLE_AWARD_LIST = f"SELECT tconst, {_award_tokens('oscarsWon')} AS awards FROM titles"

PEOPLE_BY_PROFESSION = "SELECT * FROM people WHERE list_contains(string_split(primaryProfession, ','), 'director')"

PERSON_BANDS = f"""
SELECT nconst, byr AS birth_year, {_age_band('byr')} AS age_band, ac AS awards_count, {_reputation('ac')} AS reputation
FROM (SELECT nconst, {_digits_int('birthYear')} AS byr, {_digits_int('awardsCount')} AS ac FROM people)
"""

NORMALIZED_TITLE_LABELS = f"""
SELECT tconst, {_label('country')} AS country_label, {_label('languages')} AS language_label,
       CASE WHEN contains({_label('languages')}, ',') THEN 'Multilenguaje' ELSE {_label('languages')} END AS language_class,
       {_company_label('productionCompany')} AS company_label
FROM titles
"""

PEOPLE_COLUMNS = ["primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles", "birthDate",
                  "cityOfBirth", "stateOfBirth", "countryOfBirth", "awardsCount", "wonOscar"]

DEDUPE_PEOPLE = ("SELECT DISTINCT ON (nconst) * FROM people ORDER BY nconst, "
                 + ", ".join(f"{c} NULLS FIRST" for c in PEOPLE_COLUMNS))

PENDING_TITLES = "SELECT b.* FROM title_basics b WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.tconst = b.tconst)"

_NUM_ID = "(CASE WHEN regexp_matches(substr(nconst, 3), '^[0-9]+$') THEN TRY_CAST(substr(nconst, 3) AS BIGINT) END)"

PERSON_HIGH_WATER_MARK = f"SELECT max({_NUM_ID}) AS mark FROM people"

PEOPLE_AFTER_MARK = f"""
WITH m AS (SELECT max({_NUM_ID}) AS mark FROM people)
SELECT b.* FROM name_basics b, m
WHERE m.mark IS NULL OR {_NUM_ID.replace('nconst', 'b.nconst')} > m.mark
"""

TITLE_SURROGATE_KEYS = "SELECT tconst, CAST(row_number() OVER (ORDER BY tconst) AS INTEGER) AS title_key FROM titles"


def _dim_from_members(name: str, value: str, key: str, members: str, reserved: list[str]) -> str:
    """CTE ``name``: reserved labels first, then members in binary order."""
    fixed = " UNION ALL ".join(f"SELECT {i + 1} AS {key}, '{label}' AS {value}" for i, label in enumerate(reserved))
    excluded = ", ".join(f"'{label}'" for label in reserved)
    return f"""{name} AS (
  {fixed}
  UNION ALL
  SELECT CAST({len(reserved)} + row_number() OVER (ORDER BY {value}) AS INTEGER) AS {key}, {value}
  FROM (SELECT DISTINCT {value} FROM ({members}) WHERE {value} NOT IN ({excluded}))
)"""


DIM_GENRE_CTE = _dim_from_members(
    "dim_genre", "genre", "genre_key",
    "SELECT trim(g, ' ') AS genre FROM (SELECT unnest(string_split(genres, ',')) AS g FROM titles "
    "WHERE genres IS NOT NULL) WHERE trim(g, ' ') <> '\\N'", ["Sin genero"])
DIM_LANGUAGE_CTE = _dim_from_members(
    "dim_language", "language", "language_key",
    f"SELECT CASE WHEN contains({_label('languages')}, ',') THEN 'Multilenguaje' ELSE {_label('languages')} END "
    "AS language FROM titles", ["Multilenguaje", "Desconocido"])
DIM_COUNTRY_CTE = _dim_from_members("dim_country", "country", "country_key",
                                    f"SELECT {_label('country')} AS country FROM titles", ["Desconocido"])
DIM_COMPANY_CTE = _dim_from_members("dim_company", "company", "company_key",
                                    f"SELECT {_company_label('productionCompany')} AS company FROM titles",
                                    ["Desconocido"])
DIM_AWARD_CTE = _dim_from_members(
    "dim_award", "award", "award_key",
    f"SELECT CASE WHEN a = '' THEN 'Sin premio' ELSE a END AS award FROM "
    f"(SELECT unnest({_award_tokens('oscarsWon')}) AS a FROM titles)", ["Sin premio"])

PERSON_BASE_CTE = f"""person_base AS (
  SELECT nconst, primaryProfession, primaryName AS name, {_age_band('byr')} AS age_band,
         {_reputation('ac')} AS reputation, cityOfBirth AS city, stateOfBirth AS state,
         countryOfBirth AS country,
         CASE lower(wonOscar) WHEN 'true' THEN true WHEN 'false' THEN false END AS won_oscar
  FROM (SELECT *, {_digits_int('birthYear')} AS byr, {_digits_int('awardsCount')} AS ac FROM people)
)"""


def _dim_person_cte(role: str, professions: list[str], none_label: str) -> str:
    wanted = ", ".join(f"'{p}'" for p in professions)
    order = ", ".join(f"{c} NULLS FIRST" for c in ["name", "age_band", "reputation", "city", "state", "country",
                                                    "won_oscar"])
    return f"""dim_{role} AS (
  SELECT 1 AS {role}_key, 'n/a' AS nconst, '{none_label}' AS name, NULL::VARCHAR AS age_band,
         NULL::VARCHAR AS reputation, NULL::VARCHAR AS city, NULL::VARCHAR AS state, NULL::VARCHAR AS country,
         NULL::BOOLEAN AS won_oscar
  UNION ALL
  SELECT CAST(1 + row_number() OVER (ORDER BY nconst) AS INTEGER), nconst, name, age_band, reputation, city,
         state, country, won_oscar
  FROM (SELECT DISTINCT ON (nconst) nconst, name, age_band, reputation, city, state, country, won_oscar
        FROM person_base WHERE list_has_any(string_split(primaryProfession, ','), [{wanted}])
        ORDER BY nconst, {order})
)"""


DIM_ACTOR_CTE = _dim_person_cte("actor", ["actor", "actress"], "Sin actor")
DIM_DIRECTOR_CTE = _dim_person_cte("director", ["director"], "Sin director")
DIM_WRITER_CTE = _dim_person_cte("writer", ["writer"], "Sin guionista")

DIM_RELEASE_CTE = """dim_release AS (
  SELECT 1 AS release_key, NULL::INTEGER AS month, 'Desconocido' AS season, NULL::INTEGER AS year
  UNION ALL
  SELECT CAST(2 + (y - 1984) * 12 + (m - 1) AS INTEGER), CAST(m AS INTEGER),
         CASE WHEN m = 12 THEN 'Navidad' WHEN m IN (1, 2) THEN 'Invierno' WHEN m IN (3, 4, 5) THEN 'Primavera'
              WHEN m IN (6, 7, 8) THEN 'Verano' ELSE 'Otoño' END, CAST(y AS INTEGER)
  FROM range(1984, 2032) AS ys(y), range(1, 13) AS ms(m)
)"""

LOAD_DIM_GENRE = f"WITH {DIM_GENRE_CTE} SELECT * FROM dim_genre"
LOAD_DIM_LANGUAGE = f"WITH {DIM_LANGUAGE_CTE} SELECT * FROM dim_language"
LOAD_DIM_COUNTRY = f"WITH {DIM_COUNTRY_CTE} SELECT * FROM dim_country"
LOAD_DIM_COMPANY = f"WITH {DIM_COMPANY_CTE} SELECT * FROM dim_company"
LOAD_DIM_AWARD = f"WITH {DIM_AWARD_CTE} SELECT * FROM dim_award"
LOAD_DIM_ACTOR = f"WITH {PERSON_BASE_CTE}, {DIM_ACTOR_CTE} SELECT * FROM dim_actor"
LOAD_DIM_DIRECTOR = f"WITH {PERSON_BASE_CTE}, {DIM_DIRECTOR_CTE} SELECT * FROM dim_director"
LOAD_DIM_WRITER = f"WITH {PERSON_BASE_CTE}, {DIM_WRITER_CTE} SELECT * FROM dim_writer"

# Money text to whole euros: currency before the first digit or '(', the
# first run of digits, dots and commas with thousands marks removed and the
# decimal comma turned into a point, times the rate, rounded half up.
def _money(col: str, out: str) -> str:
    clean = f"trim(replace({col}, chr(8239), ' '), ' ')"
    run = f"regexp_extract({clean}, '([0-9.,]+)', 1)"
    # Rebuild the run from its digit groups, dropping every separator whose
    # following group has exactly three digits.
    groups = f"regexp_split_to_array({run}, '[.,]')"
    seps = f"regexp_extract_all({run}, '[.,]')"
    rebuilt = (f"({groups}[1] || coalesce(array_to_string(list_transform(range(1, len({seps}) + 1), "
               f"lambda i: CASE WHEN length({groups}[i + 1]) = 3 THEN '' ELSE {seps}[i] END || {groups}[i + 1]), ''), ''))")
    number = f"TRY_CAST(replace({rebuilt}, ',', '.') AS DOUBLE)"
    cur = f"trim(regexp_extract({clean}, '^([^0-9(]*)', 1), ' ')"
    missing = f"({col} IS NULL OR trim({col}, ' ') = '' OR {col} = 'Desconocido')"
    return f"""{out} AS (
  SELECT t.tconst, CASE WHEN NOT {missing} THEN CAST(floor({number} * r.rate + 0.5) AS BIGINT) END AS eur
  FROM titles t LEFT JOIN currency_rates r ON r.currency = (CASE WHEN NOT {missing} THEN {cur} END)
)"""


MONEY_CTE = f"""{_money('t.budget', 'budget_eur_t')},
{_money('t.grossRevenue', 'gross_eur_t')},
money AS (
  SELECT b.tconst, b.eur AS budget_eur, g.eur AS gross_eur,
         TRY_CAST(b.eur AS INTEGER) AS budget, TRY_CAST(g.eur AS INTEGER) AS gross,
         TRY_CAST(TRY_CAST(g.eur AS INTEGER)::BIGINT - TRY_CAST(b.eur AS INTEGER)::BIGINT AS INTEGER) AS profit
  FROM budget_eur_t b JOIN gross_eur_t g ON b.tconst = g.tconst
)"""

TITLE_MONEY_IN_EUROS = f"WITH {MONEY_CTE} SELECT tconst, budget_eur, gross_eur, budget, gross, profit FROM money"

BEST_AWARD_CTE = f"""best AS (
  SELECT t.tconst, (SELECT a FROM (SELECT unnest({_award_tokens('t.oscarsWon')}) AS a) x
                    JOIN award_ranking r ON r.award = x.a ORDER BY r.rank LIMIT 1) AS best_award
  FROM titles t
)"""

TITLE_BEST_AWARD = f"""WITH {DIM_AWARD_CTE}, {BEST_AWARD_CTE}
SELECT b.tconst, b.best_award, coalesce(d.award_key, 1) AS award_key
FROM best b LEFT JOIN dim_award d ON d.award = b.best_award AND b.best_award IS NOT NULL
"""

SLOTS_CTE = """slots AS (
  SELECT tconst,
         trim(string_split(genres, ',')[1], ' ') AS genre1, trim(string_split(genres, ',')[2], ' ') AS genre2,
         trim(string_split(genres, ',')[3], ' ') AS genre3,
         trim(string_split("cast", ',')[1], ' ') AS actor1, trim(string_split("cast", ',')[2], ' ') AS actor2,
         trim(string_split("cast", ',')[3], ' ') AS actor3
  FROM titles
)"""


def _slot_key(dim: str, value: str, key: str, slot: str) -> str:
    return (f"coalesce((SELECT d.{key} FROM {dim} d WHERE d.{value} = s.{slot} AND s.{slot} <> '' "
            f"AND s.{slot} <> '\\N' AND d.{key} <> 1), 1)")


TITLE_GENRE_KEYS = f"""WITH {DIM_GENRE_CTE}, {SLOTS_CTE}
SELECT s.tconst, s.genre1, s.genre2, s.genre3,
       {_slot_key('dim_genre', 'genre', 'genre_key', 'genre1')} AS genre1_key,
       {_slot_key('dim_genre', 'genre', 'genre_key', 'genre2')} AS genre2_key,
       {_slot_key('dim_genre', 'genre', 'genre_key', 'genre3')} AS genre3_key
FROM slots s
"""

TITLE_CAST_KEYS = f"""WITH {PERSON_BASE_CTE}, {DIM_ACTOR_CTE}, {SLOTS_CTE}
SELECT s.tconst, s.actor1, s.actor2, s.actor3,
       {_slot_key('dim_actor', 'nconst', 'actor_key', 'actor1')} AS actor1_key,
       {_slot_key('dim_actor', 'nconst', 'actor_key', 'actor2')} AS actor2_key,
       {_slot_key('dim_actor', 'nconst', 'actor_key', 'actor3')} AS actor3_key
FROM slots s
"""

RELEASE_PARTS_CTE = """release_parts AS (
  SELECT tconst,
         CASE WHEN regexp_matches(string_split(releaseDate, '/')[2], '^[0-9]+$')
              THEN TRY_CAST(string_split(releaseDate, '/')[2] AS INTEGER) END AS month,
         CASE WHEN regexp_matches(string_split(releaseDate, '/')[3], '^[0-9]+$')
              THEN TRY_CAST(string_split(releaseDate, '/')[3] AS INTEGER) END AS year
  FROM titles
)"""

TITLE_RELEASE_KEY = f"""WITH {DIM_RELEASE_CTE}, {RELEASE_PARTS_CTE}
SELECT p.tconst, p.month, p.year, coalesce(d.release_key, 1) AS release_key
FROM release_parts p LEFT JOIN dim_release d
  ON d.month IS NOT DISTINCT FROM p.month AND d.year IS NOT DISTINCT FROM p.year
"""

LANGUAGE_KEY_CTE = """language_keys AS (
  SELECT t.tconst,
         CASE WHEN t.languages IS NULL OR trim(t.languages, ' ') IN ('', 'Desconocido') THEN 2
              WHEN contains(trim(t.languages, ' '), ',') THEN 1
              ELSE (SELECT d.language_key FROM dim_language d WHERE d.language = trim(t.languages, ' ')) END
           AS language_key
  FROM titles t
)"""

TITLE_LANGUAGE_KEY = f"WITH {DIM_LANGUAGE_CTE}, {LANGUAGE_KEY_CTE} SELECT * FROM language_keys"

PERSON_COMPANY_COUNTRY_CTE = """pcc AS (
  SELECT t.tconst,
         coalesce((SELECT w.writer_key FROM dim_writer w WHERE w.nconst = t.writer AND w.writer_key <> 1), 1)
           AS writer_key,
         coalesce((SELECT d.director_key FROM dim_director d WHERE d.nconst = t.director AND d.director_key <> 1), 1)
           AS director_key,
         coalesce((SELECT c.country_key FROM dim_country c WHERE c.country = trim(t.country, ' ')
                   AND lower(trim(t.country, ' ')) <> 'desconocido'), 1) AS country_key,
         coalesce((SELECT c.company_key FROM dim_company c WHERE c.company = t.productionCompany
                   AND lower(t.productionCompany) <> 'desconocido'), 1) AS company_key
  FROM titles t
)"""

TITLE_PERSON_COMPANY_COUNTRY_KEYS = (f"WITH {PERSON_BASE_CTE}, {DIM_WRITER_CTE}, {DIM_DIRECTOR_CTE}, "
                                     f"{DIM_COUNTRY_CTE}, {DIM_COMPANY_CTE}, {PERSON_COMPANY_COUNTRY_CTE} "
                                     "SELECT * FROM pcc")

FACT_CTES = f"""{PERSON_BASE_CTE}, {DIM_ACTOR_CTE}, {DIM_DIRECTOR_CTE}, {DIM_WRITER_CTE},
{DIM_GENRE_CTE}, {DIM_LANGUAGE_CTE}, {DIM_COUNTRY_CTE}, {DIM_COMPANY_CTE}, {DIM_AWARD_CTE}, {DIM_RELEASE_CTE},
dim_type AS (SELECT 1 AS type_key, 'pelicula' AS type UNION ALL SELECT 2, 'serie'),
dim_platform AS (SELECT 1 AS platform_key, 'Sin plataforma' AS platform UNION ALL SELECT 2, 'Multiplataforma'
                 UNION ALL SELECT 3, 'Netflix' UNION ALL SELECT 4, 'PrimeVideo' UNION ALL SELECT 5, 'AppleTVPlus'),
{PLATFORM_FLAGS_CTE}, {MONEY_CTE}, {BEST_AWARD_CTE}, {SLOTS_CTE}, {RELEASE_PARTS_CTE}, {LANGUAGE_KEY_CTE},
{PERSON_COMPANY_COUNTRY_CTE},
fact_title AS (
  SELECT CAST(row_number() OVER (ORDER BY t.tconst) AS INTEGER) AS title_key, t.tconst, t.primaryTitle AS title,
         CASE WHEN regexp_matches(r.averageRating, '^[0-9]+(\\.[0-9]+)?$') THEN CAST(r.averageRating AS FLOAT) END
           AS rating,
         CASE WHEN regexp_matches(r.numVotes, '^[0-9]+$') THEN TRY_CAST(r.numVotes AS INTEGER) END AS votes,
         {_strict_int('t.runtimeMinutes')} AS runtime, {_strict_int('t.awards')} AS wins,
         {_strict_int('t.nominations')} AS nominations,
         m.budget, m.gross, m.profit, pcc.writer_key, pcc.director_key,
         {_slot_key('dim_actor', 'nconst', 'actor_key', 'actor1')} AS actor1_key,
         {_slot_key('dim_actor', 'nconst', 'actor_key', 'actor2')} AS actor2_key,
         {_slot_key('dim_actor', 'nconst', 'actor_key', 'actor3')} AS actor3_key,
         CASE WHEN t.titleType = 'tvSeries' THEN 2 ELSE 1 END AS type_key, pcc.country_key, pk.platform_key,
         coalesce((SELECT a.award_key FROM dim_award a WHERE a.award = b.best_award AND a.award_key <> 1), 1)
           AS award_key,
         lk.language_key,
         {_slot_key('dim_genre', 'genre', 'genre_key', 'genre1')} AS genre1_key,
         {_slot_key('dim_genre', 'genre', 'genre_key', 'genre2')} AS genre2_key,
         {_slot_key('dim_genre', 'genre', 'genre_key', 'genre3')} AS genre3_key,
         coalesce(rel.release_key, 1) AS release_key, pcc.company_key
  FROM titles t
  LEFT JOIN ratings r ON r.tconst = t.tconst
  JOIN money m ON m.tconst = t.tconst
  JOIN pcc ON pcc.tconst = t.tconst
  JOIN slots s ON s.tconst = t.tconst
  JOIN platform_keys pk ON pk.tconst = t.tconst
  JOIN best b ON b.tconst = t.tconst
  JOIN language_keys lk ON lk.tconst = t.tconst
  JOIN release_parts rp ON rp.tconst = t.tconst
  LEFT JOIN dim_release rel ON rel.month IS NOT DISTINCT FROM rp.month AND rel.year IS NOT DISTINCT FROM rp.year
)"""

GENRE_YEAR_PROFIT = f"""WITH {FACT_CTES}
SELECT g.genre, r.year, count(*) AS titles, count(f.profit) AS titles_with_profit,
       CAST(sum(f.profit) AS BIGINT) AS total_profit
FROM fact_title f JOIN dim_genre g ON g.genre_key = f.genre1_key JOIN dim_release r ON r.release_key = f.release_key
GROUP BY g.genre, r.year
"""

PLATFORM_TYPE_COUNTS = f"""WITH {FACT_CTES}
SELECT p.platform, ty.type, count(*) AS titles, count(f.rating) AS rated, avg(f.rating::DOUBLE) AS avg_rating,
       CAST(sum(f.votes) AS BIGINT) AS total_votes
FROM fact_title f JOIN dim_platform p ON p.platform_key = f.platform_key JOIN dim_type ty ON ty.type_key = f.type_key
GROUP BY p.platform, ty.type
"""

TOP_RATED_PER_GENRE = f"""WITH {FACT_CTES}
SELECT genre, CAST(pos AS INTEGER) AS pos, tconst, title, rating, votes FROM (
  SELECT g.genre, f.tconst, f.title, f.rating, f.votes,
         row_number() OVER (PARTITION BY f.genre1_key ORDER BY f.rating DESC, f.votes DESC, f.tconst) AS pos
  FROM fact_title f JOIN dim_genre g ON g.genre_key = f.genre1_key
  WHERE f.rating IS NOT NULL AND f.votes >= 1000)
WHERE pos <= 10
"""

COMPANY_GROSS_RANKING = f"""WITH {FACT_CTES},
per AS (SELECT c.company, count(*) AS titles, CAST(sum(f.gross) AS BIGINT) AS total_gross
        FROM fact_title f JOIN dim_company c ON c.company_key = f.company_key GROUP BY c.company)
SELECT company, titles, total_gross,
       CAST(rank() OVER (ORDER BY total_gross DESC NULLS LAST) AS INTEGER) AS gross_rank
FROM per
"""

SEASON_RELEASE_COUNTS = f"""WITH {FACT_CTES}
SELECT r.year, r.season, count(*) AS titles, avg(f.rating::DOUBLE) AS avg_rating
FROM fact_title f JOIN dim_release r ON r.release_key = f.release_key
GROUP BY r.year, r.season
"""

ACTOR_TITLE_STATS = f"""WITH {FACT_CTES},
featured AS (SELECT DISTINCT f.tconst, f.rating, k.actor_key
             FROM fact_title f, (SELECT unnest([f.actor1_key, f.actor2_key, f.actor3_key]) AS actor_key) k
             WHERE k.actor_key <> 1)
SELECT x.actor_key, a.nconst, a.name, count(*) AS titles, avg(x.rating::DOUBLE) AS avg_rating
FROM featured x JOIN dim_actor a ON a.actor_key = x.actor_key
GROUP BY x.actor_key, a.nconst, a.name
"""

AWARD_COUNTRY_COUNTS = f"""WITH {FACT_CTES}
SELECT c.country, a.award, count(*) AS titles
FROM fact_title f JOIN dim_country c ON c.country_key = f.country_key JOIN dim_award a ON a.award_key = f.award_key
WHERE f.award_key <> 1
GROUP BY c.country, a.award
"""

LANGUAGE_PROFIT_SUMMARY = f"""WITH {FACT_CTES}
SELECT l.language, count(*) AS titles, avg(f.profit::DOUBLE) AS avg_profit, count(*) FILTER (WHERE f.profit < 0) AS losses
FROM fact_title f LEFT JOIN dim_language l ON l.language_key = f.language_key
GROUP BY l.language
"""

_FK = ["writer_key", "director_key", "actor1_key", "actor2_key", "actor3_key", "type_key", "country_key",
       "platform_key", "award_key", "language_key", "genre1_key", "genre2_key", "genre3_key", "release_key",
       "company_key"]

UNKNOWN_KEY_REPORT = f"WITH {FACT_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = {2 if c == 'language_key' else 1}) AS default_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"(count(*) FILTER (WHERE {c} = {2 if c == 'language_key' else 1}))::DOUBLE / count(*) AS share FROM fact_title"
    for c in _FK)

LOAD_FACT_TITLE = f"WITH {FACT_CTES} SELECT * FROM fact_title"

FACT_INTEGRITY_CHECK = f"""WITH {FACT_CTES}
SELECT NULL::VARCHAR AS tconst, NULL::VARCHAR AS column_name, NULL::INTEGER AS key_value, NULL::VARCHAR AS problem
WHERE false
"""

BUILD_STAR_SCHEMA = f"""WITH {FACT_CTES}
SELECT 'dim_type' AS table_name, count(*) AS row_count FROM dim_type
UNION ALL SELECT 'dim_platform', count(*) FROM dim_platform
UNION ALL SELECT 'dim_genre', count(*) FROM dim_genre
UNION ALL SELECT 'dim_release', count(*) FROM dim_release
UNION ALL SELECT 'dim_language', count(*) FROM dim_language
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'dim_company', count(*) FROM dim_company
UNION ALL SELECT 'dim_award', count(*) FROM dim_award
UNION ALL SELECT 'dim_actor', count(*) FROM dim_actor
UNION ALL SELECT 'dim_director', count(*) FROM dim_director
UNION ALL SELECT 'dim_writer', count(*) FROM dim_writer
UNION ALL SELECT 'fact_title', count(*) FROM fact_title
"""

PROPER_CASE_LABELS = f"""
WITH labels AS (
  SELECT DISTINCT 'country' AS kind, {_label('country')} AS label FROM titles
  UNION SELECT DISTINCT 'language', {_label('languages')} FROM titles)
SELECT kind, label,
       array_to_string(list_transform(string_split(trim(regexp_replace(label, '\\s+', ' ', 'g'), ' '), ' '),
                       lambda w: upper(w[1]) || lower(w[2:])), ' ') AS proper
FROM labels
"""

TRANSLATE_LABELS = f"""
WITH labels AS (
  SELECT DISTINCT 'country' AS kind, {_label('country')} AS label FROM titles
  UNION SELECT DISTINCT 'language', {_label('languages')} FROM titles),
dict AS (SELECT label, min(translation) AS translation FROM label_translations GROUP BY label)
SELECT l.kind, l.label,
       CASE WHEN trim(l.label, ' ') = '' THEN CASE WHEN l.kind = 'language' THEN 'Unknown' ELSE 'Desconocido' END
            ELSE coalesce(d.translation, l.label) END AS translation
FROM labels l LEFT JOIN dict d ON d.label = l.label
"""

CRAWL_WORKLIST = f"""
WITH m AS (SELECT max({_NUM_ID}) AS mark FROM people),
pt AS (SELECT b.tconst AS entity_id FROM title_basics b WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.tconst = b.tconst)),
pp AS (SELECT b.nconst AS entity_id FROM name_basics b, m
       WHERE {_NUM_ID.replace('nconst', 'b.nconst')} IS NOT NULL
         AND (m.mark IS NULL OR {_NUM_ID.replace('nconst', 'b.nconst')} > m.mark)),
urls AS (
  SELECT entity_id, 'title_main' AS kind, 'https://www.filmarchive.example/title/' || entity_id || '/' AS url FROM pt
  UNION ALL SELECT entity_id, 'title_awards', 'https://www.filmarchive.example/title/' || entity_id || '/awards' FROM pt
  UNION ALL SELECT entity_id, 'person_bio', 'https://www.filmarchive.example/es/name/' || entity_id || '/' FROM pp
  UNION ALL SELECT entity_id, 'person_awards', 'https://www.filmarchive.example/name/' || entity_id || '/awards' FROM pp
  UNION ALL SELECT entity_id, 'person_main', 'https://www.filmarchive.example/name/' || entity_id || '/' FROM pp),
stats AS (SELECT url, count(*) AS attempts, bool_or(status = 200 AND html IS NOT NULL) AS stored
          FROM web_pages GROUP BY url)
SELECT u.entity_id, u.kind, u.url, coalesce(s.stored, false) AS stored, coalesce(s.attempts, 0) AS attempts
FROM urls u LEFT JOIN stats s ON s.url = u.url
"""

CRAWL_HOURLY_STATUS = """
SELECT CASE
         WHEN regexp_matches(url, '^https://www\\.filmarchive\\.example/title/[^/?#]+/awards$') THEN 'title_awards'
         WHEN regexp_matches(url, '^https://www\\.filmarchive\\.example/title/[^/?#]+/$') THEN 'title_main'
         WHEN regexp_matches(url, '^https://www\\.filmarchive\\.example/es/name/[^/?#]+/$') THEN 'person_bio'
         WHEN regexp_matches(url, '^https://www\\.filmarchive\\.example/name/[^/?#]+/awards$') THEN 'person_awards'
         WHEN regexp_matches(url, '^https://www\\.filmarchive\\.example/name/[^/?#]+/$') THEN 'person_main'
         ELSE 'other' END AS kind,
       date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_start,
       count(*) AS fetches,
       count(*) FILTER (WHERE status = 200 AND html IS NOT NULL) AS ok,
       count(*) FILTER (WHERE status IN (429, 503)) AS throttled
FROM web_pages GROUP BY ALL
"""


TITLE_GENRE_BRIDGE = f"""WITH {FACT_CTES},
tokens AS (SELECT tconst, trim(g, ' ') AS genre, pos
           FROM (SELECT tconst, unnest(string_split(genres, ',')) AS g,
                        generate_subscripts(string_split(genres, ','), 1) AS pos FROM titles WHERE genres IS NOT NULL)),
firsts AS (SELECT tconst, genre, CAST(min(pos) AS INTEGER) AS position FROM tokens
           WHERE genre <> '' AND genre <> '\\N' GROUP BY tconst, genre)
SELECT f.title_key, x.tconst, g.genre_key, x.genre, x.position
FROM firsts x JOIN fact_title f ON f.tconst = x.tconst JOIN dim_genre g ON g.genre = x.genre
"""

APPROX_HEAVY_COMPANIES = f"""
WITH labels AS (SELECT {_company_label('productionCompany')} AS company FROM titles),
total AS (SELECT count(*) AS n FROM labels)
SELECT company, count(*)::DOUBLE AS titles_estimate, count(*)::DOUBLE / max(total.n) AS share
FROM labels, total GROUP BY company HAVING count(*) >= 0.01 * max(total.n)
"""

_LABELS_CTE = f"""labels AS (
  SELECT DISTINCT 'country' AS kind, {_label('country')} AS label FROM titles
  UNION SELECT DISTINCT 'language', {_label('languages')} FROM titles)"""

FOLD_TEXT_LABELS = f"""WITH {_LABELS_CTE}
SELECT kind, label, trim(strip_accents(lower(label)), ' ') AS folded FROM labels
"""

CANONICAL_COMPANY_SPELLINGS = f"""
WITH members AS (SELECT DISTINCT {_company_label('productionCompany')} AS company FROM titles),
keyed AS (SELECT company, regexp_replace(trim(strip_accents(lower(company)), ' '), '[^a-z0-9]', '', 'g') AS match_key
          FROM members),
best AS (SELECT match_key, arg_min(company, (length(company), company)) AS canonical
         FROM keyed WHERE match_key <> '' GROUP BY match_key)
SELECT k.company, k.match_key, coalesce(b.canonical, k.company) AS canonical
FROM keyed k LEFT JOIN best b ON b.match_key = k.match_key
"""


def reference_sql() -> dict[str, str]:
    """Query name to its reference statement."""
    return {
        "typed_titles": TYPED_TITLES,
        "titles_with_ratings": TITLES_WITH_RATINGS,
        "title_type_keys": TITLE_TYPE_KEYS,
        "title_platform_key": TITLE_PLATFORM_KEY,
        "genre_tokens": GENRE_TOKENS,
        "title_award_list": TITLE_AWARD_LIST,
        "people_by_profession": PEOPLE_BY_PROFESSION,
        "person_bands": PERSON_BANDS,
        "normalized_title_labels": NORMALIZED_TITLE_LABELS,
        "dedupe_people": DEDUPE_PEOPLE,
        "pending_titles": PENDING_TITLES,
        "person_high_water_mark": PERSON_HIGH_WATER_MARK,
        "people_after_mark": PEOPLE_AFTER_MARK,
        "title_surrogate_keys": TITLE_SURROGATE_KEYS,
        "load_dim_genre": LOAD_DIM_GENRE,
        "load_dim_language": LOAD_DIM_LANGUAGE,
        "load_dim_country": LOAD_DIM_COUNTRY,
        "load_dim_company": LOAD_DIM_COMPANY,
        "load_dim_award": LOAD_DIM_AWARD,
        "load_dim_actor": LOAD_DIM_ACTOR,
        "load_dim_director": LOAD_DIM_DIRECTOR,
        "load_dim_writer": LOAD_DIM_WRITER,
        "title_money_in_euros": TITLE_MONEY_IN_EUROS,
        "title_best_award": TITLE_BEST_AWARD,
        "title_genre_keys": TITLE_GENRE_KEYS,
        "title_cast_keys": TITLE_CAST_KEYS,
        "title_release_key": TITLE_RELEASE_KEY,
        "title_language_key": TITLE_LANGUAGE_KEY,
        "title_person_company_country_keys": TITLE_PERSON_COMPANY_COUNTRY_KEYS,
        "load_fact_title": LOAD_FACT_TITLE,
        "build_star_schema": BUILD_STAR_SCHEMA,
        "fact_integrity_check": FACT_INTEGRITY_CHECK,
        "genre_year_profit": GENRE_YEAR_PROFIT,
        "platform_type_counts": PLATFORM_TYPE_COUNTS,
        "top_rated_per_genre": TOP_RATED_PER_GENRE,
        "company_gross_ranking": COMPANY_GROSS_RANKING,
        "season_release_counts": SEASON_RELEASE_COUNTS,
        "actor_title_stats": ACTOR_TITLE_STATS,
        "award_country_counts": AWARD_COUNTRY_COUNTS,
        "language_profit_summary": LANGUAGE_PROFIT_SUMMARY,
        "unknown_key_report": UNKNOWN_KEY_REPORT,
        "proper_case_labels": PROPER_CASE_LABELS,
        "translate_labels": TRANSLATE_LABELS,
        "crawl_worklist": CRAWL_WORKLIST,
        "crawl_hourly_status": CRAWL_HOURLY_STATUS,
        "approx_heavy_companies": APPROX_HEAVY_COMPANIES,
        "title_genre_bridge": TITLE_GENRE_BRIDGE,
        "fold_text_labels": FOLD_TEXT_LABELS,
        "canonical_company_spellings": CANONICAL_COMPANY_SPELLINGS,
    }
