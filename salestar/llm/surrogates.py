"""Personal data: replace detected entities by keyed surrogates of the same type and format.

Addresses, numbers, secrets and titled names are found by one pattern.  A surrogate
follows from a secret key and the entity alone, so one person or account has the same
surrogate everywhere.  Digits stay digits and letters keep their case; a name gets
a given name of the same gender and script, and its surname is replaced by itself, so
"Ms. Ann Smith" and "Ms. Smith" still agree.  Two entities that would share a surrogate, or
one whose surrogate is a real entity of the corpus, are drawn again until none collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestar.llm.storage import stored

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Mme|Sra|Señora|Г-жа"
MALE_TITLES = "Mr|Herr|Sr|Señor|Г-н"
ENTITY = "|".join(
    [
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
        r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,128}(?![\p{L}\p{N}])",
        r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
        r"(?<![\d+])\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}(?!\d)",
        r"(?<!\d)\(?\d{3}\)?[ -]\d{3}-\d{4}(?!\d)",
        r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
        rf"(?<!\p{{L}})(?:{FEMALE_TITLES}|{MALE_TITLES})\.? \p{{Lu}}\p{{L}}{{1,30}}(?: \p{{Lu}}\p{{L}}{{1,30}})?",
    ]
)
#: Given names by script and gender.
GIVEN = {
    ("latin", "f"): ["Ada", "Clara", "Elena", "Greta", "Ines", "Julia", "Laura", "Maria", "Nora", "Paula", "Rosa", "Vera"],
    ("latin", "m"): ["Adrian", "Bruno", "David", "Emil", "Felix", "Hugo", "Julian", "Leon", "Martin", "Oscar", "Simon", "Victor"],
    ("cyrillic", "f"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Юрий"],
}
SYLLABLES = {"latin": ["ba", "del", "fer", "gan", "hol", "kin", "lor", "mar", "nes", "pol", "ras", "sen", "tal", "ver", "wil", "zan"], "cyrillic": ["ба", "вор", "гал", "дем", "зор", "кол", "лен", "мар", "нов", "пет", "рас", "сам", "тур", "фед", "хор", "чер"]}


def once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed a single time."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _pick(names: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, names)), (number % len(names) + 1).cast("int"))


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The surrogate of one entity on a given attempt."""

    def seeded(text: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), F.lower(text)).cast("binary"), 512)

    def byte(seed: Column, i: Column) -> Column:
        return F.conv(F.substring(seed, F.pmod(2 * i, F.lit(126)) + 1, F.lit(2)), 16, 10).cast("int")

    def masked(text: Column, seed: Column, kept: Column) -> Column:
        def swap(c: Column, i: Column) -> Column:
            n = byte(seed, i)
            return (
                F.when((i < kept) | ~c.rlike(r"[\p{L}\p{N}]"), c).when(c.rlike(r"\p{N}"), (n % 10).cast("string"))
                .when(c.rlike(r"\p{Lu}"), F.char(n % 26 + 65)).otherwise(F.char(n % 26 + 97))
            )

        return F.array_join(F.transform(F.split(text, ""), swap), "")

    def name(text: Column) -> Column:
        parts = F.split(text, " ")
        surname = F.element_at(parts, -1)

        def by_script(script: str) -> Column:
            given = lambda gender: once(seeded(F.element_at(parts, 2)), lambda s: _pick(GIVEN[script, gender], byte(s, F.lit(0))))
            first = F.when(F.size(parts) < 3, F.lit(None)).when(text.rlike(rf"^(?:{FEMALE_TITLES})\b"), given("f")).otherwise(given("m"))
            last = once(seeded(surname), lambda s: F.initcap(F.concat(*(_pick(SYLLABLES[script], byte(s, F.lit(i))) for i in range(5)))))
            return F.concat_ws(" ", F.element_at(parts, 1), first, last)

        return F.when(surname.rlike(r"\p{IsCyrillic}"), by_script("cyrillic")).otherwise(by_script("latin"))

    def hexadecimal(seed: Column) -> Column:
        # A digit that turns into a letter is a capital only where the entity has no small letters.
        capitals = F.when(entity.rlike("[A-F]") & ~entity.rlike("[a-f]"), "[0-9A-F]").otherwise("[A-F]")

        def swap(c: Column, i: Column) -> Column:
            digit = F.substring(seed, i % 128 + 1, F.lit(1))
            return F.when(F.rlike(c, capitals), F.upper(digit)).otherwise(digit)

        return F.array_join(F.transform(F.split(entity, ""), swap), "")

    def drawn(seed: Column) -> Column:
        address = F.concat_ws(".", *((byte(seed, F.lit(i)) % 223 + 1).cast("string") for i in range(4)))
        domain_end = F.regexp_extract(entity, r"\.[^.]*$", 0)
        before = F.substring(entity, F.lit(1), F.char_length(entity) - F.char_length(domain_end))
        return (
            F.when(entity.contains("@"), F.concat(masked(before, seed, F.lit(0)), domain_end))
            .when(entity.rlike(r"^[0-9A-Fa-f]{32,}$"), hexadecimal(seed))
            .when(entity.rlike(r"^\d+(\.\d+){3}$"), address)
            .when(entity.rlike(r"^\p{L}"), name(entity))
            .otherwise(masked(entity, seed, F.when(entity.startswith("+"), F.lit(2)).otherwise(F.lit(1))))
        )

    return once(seeded(entity), drawn)


def redrawn(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``attempt`` (1 or more) of the entities whose first surrogates collide; ``entities`` are distinct."""
    drawn = entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", surrogate(F.col("entity"), key, F.col("attempt"))).checkpoint()
    while True:
        same = Window.partitionBy("surrogate").orderBy("attempt", "entity")
        taken = entities.select(F.col("entity").alias("surrogate"), F.lit(True).alias("taken"))
        checked = drawn.withColumn("place", F.row_number().over(same)).join(taken, "surrogate", "left")
        collide = (F.col("place") > 1) | F.col("taken").isNotNull()
        if checked.where(collide).isEmpty():
            return drawn.where("attempt > 0").select("entity", "attempt")
        again = checked.withColumn("attempt", F.col("attempt") + collide.cast("int")).drop("place", "taken", "surrogate")
        drawn = again.withColumn("surrogate", surrogate(F.col("entity"), key, F.col("attempt"))).checkpoint()


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every detected entity of ``text_col`` replaced, plus ``n_entities``.

    Null texts stay null with 0 entities; all other characters stay as they are.
    An existing ``n_entities`` is replaced.  An empty ``key`` is refused, as anyone could
    then compute the surrogates.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    found = docs.withColumn("__found", F.coalesce(F.regexp_extract_all(F.col(text_col), F.lit(ENTITY), F.lit(0)), F.expr("cast(array() as array<string>)")))
    entities = found.select(F.explode("__found").alias("entity")).distinct().checkpoint()
    again = redrawn(entities, key)
    # Collisions are rare: a map of those in a document travels to it by its entities.
    numbered = found.withColumn("__entities", F.array_sort(F.array_distinct("__found")))
    attempts = numbered.select("__entities").where("size(__entities) > 0").distinct().select("__entities", F.explode("__entities").alias("entity")).join(again, "entity").groupBy("__entities").agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("__attempts"))
    # Texts without entities match nothing; a number of their own spreads them if the join has to shuffle.
    numbered = numbered.withColumn("__spread", F.when(F.size("__found") == 0, F.monotonically_increasing_id() + 1).otherwise(F.lit(0)))
    ready = numbered.join(stored(attempts, "redrawn_entities").withColumn("__spread", F.lit(0).cast("long")), ["__entities", "__spread"], "left")
    swapped = F.transform("__found", lambda entity: surrogate(entity, key, F.coalesce(F.element_at("__attempts", entity), F.lit(0))))
    # The text between entities, each piece but the first preceded by a surrogate.
    pieces = F.split(F.col(text_col), ENTITY, -1)
    ready = ready.withColumn("__swapped", swapped)
    text = F.when(F.size("__found") == 0, F.col(text_col)).otherwise(F.array_join(F.zip_with(pieces, F.concat("__swapped", F.array(F.lit(""))), lambda piece, entity: F.concat(piece, entity)), ""))
    return ready.withColumns({text_col: text, "n_entities": F.size("__found")}).drop("__found", "__entities", "__attempts", "__spread", "__swapped")
