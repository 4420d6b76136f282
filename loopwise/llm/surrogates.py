"""Replace personal data by surrogates of the same kind, in DataFrame expressions only.

Each entity is replaced by a made-up one that a secret key determines, so the
same person or address reads the same everywhere.  Surrogates keep the format:
length, letter case, punctuation, country code, check digit, and for names the
gender and script.  A dictionary of all entities shows where two of them, or a
surrogate and a real entity, would coincide, and those are drawn again.  Each
word of a name has a surrogate of its own, so long and short forms agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.work import numbered, stored
from loopwise.sources.tables import read_table

MALE_TITLES = "Mr|Sir|Herr|Monsieur|Señor|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа"
# Kinds in order of precedence where matches could begin at the same character.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<![A-Za-z0-9])[0-9a-fA-F]{32,64}(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){3}(?![\d-])",
    # Cards of other lengths, written in one or in their issuers' groups; only those with a valid check digit count.
    "long": r"(?<![\w+.-])(?:\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{4}){3}[ -]\d{3})(?![\w-]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)",
    # Without a country code: an area code in brackets, three groups of 3, 3 and 4 digits, or a leading 0 and 9 to 11 digits in all, but no date.
    "local": r"(?<![\w+.-])(?:(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\(0\d{1,4}\) ?\d{3,4}[ -]?\d{3,4}"
             r"|(?!\d\d[ -]\d\d[ -]\d{4}(?!\d))0(?:[ -]?\d){8,10})(?![\w-]|\.\d)",
    "name": rf"(?=\p{{Lu}})(?<=\b(?:{MALE_TITLES}|{FEMALE_TITLES})\.? )\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
# Texts without any of these hold no entity, and looking for single characters and words is cheap.
HINTS = ["[0-9@]", *f"{MALE_TITLES}|{FEMALE_TITLES}".split("|")]
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
LETTERS_AROUND = r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])"
# A format may have no free value left; after so many draws its last entities trade theirs.
DRAWS = 8
# Syllables of surrogate names in Latin and Cyrillic script.
LATIN = ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "ra", "se", "ti", "vo", "za", "lu", "pe", "ni"]
CYRILLIC = ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "ра", "се", "ти", "во", "за", "лу", "пе", "ни"]


def _check_sum(digits: Column) -> Column:
    """The sum that decides on a check digit, of the digits before it; every other one counts double, the last one too."""
    doubled = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 0, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b)


def _has_check_digit(entity: Column) -> Column:
    digits = F.split(F.regexp_replace(entity, r"\D", ""), "").cast("array<int>")
    return (_check_sum(F.slice(digits, 1, F.size(digits) - 1)) + F.element_at(digits, -1)) % 10 == 0


def _kind(entity: Column) -> Column:
    """The kind of an entity, null for a long number that is no card."""
    whole = lambda name: entity.rlike(f"^(?:{PATTERNS[name]})$")
    return (F.when(entity.contains("@"), "email").when(whole("secret"), "secret").when(whole("ip"), "ip")
             .when(entity.startswith("+"), "phone").when(whole("card"), "card")
             .when(whole("long"), F.when(_has_check_digit(entity), "card")).when(entity.rlike(r"^[\d(]"), "phone").otherwise("name"))


def _normal(entity: Column, kind: Column) -> Column:
    """The form that all spellings of an entity share."""
    return (F.when(kind == "email", F.lower(entity)).when(kind == "secret", F.lower(entity))
             .when(kind.isin("card", "phone"), F.regexp_replace(entity, r"[^\d+]", ""))
             .otherwise(entity))


def _digit(noise: Column, at: Column | int) -> Column:
    """A digit from the hexadecimal noise, even enough for replacing digits."""
    return F.conv(F.substr(noise, F.lit(at) * 3 % 120 + 1, F.lit(3)), 16, 10).cast("int") % 10


def _kept_digits(digits: Column) -> Column:
    """How many leading digits of a phone number stay: the country code and the first one."""
    return F.greatest(F.length(digits) - 10, F.lit(1))


def _surrogate(kind: Column, value: Column, female: Column, turn: Column, noise: Column) -> Column:
    """The normal form of a surrogate; ``noise`` holds 128 hexadecimal digits."""
    digits = F.regexp_replace(value, r"\D", "")
    between = F.transform(F.sequence(F.lit(1), F.greatest(F.length(digits) - 2, F.lit(1))), lambda i: _digit(noise, i))
    first = F.substr(digits, F.lit(1), F.lit(1)).cast("int")
    body = F.concat(F.array(first), between)
    check = (10 - _check_sum(body) % 10) % 10
    card = F.concat(F.array_join(body.cast("array<string>"), ""), check.cast("string"))
    kept = _kept_digits(digits)
    phone = F.concat(F.when(value.startswith("+"), "+").otherwise(""), F.substr(digits, F.lit(1), kept), F.array_join(
        F.transform(F.sequence(F.lit(1), F.length(digits) - kept), lambda i: _digit(noise, i).cast("string")), ""))
    octet = lambda i: (F.conv(F.substr(noise, F.lit(8 * i + 1), F.lit(8)), 16, 10).cast("long") % 254 + 1).cast("string")
    top = F.regexp_extract(value, r"\.([a-z]{2,})$", 1)
    email = F.concat(F.translate(F.substr(noise, F.lit(1), F.lit(12)), "0123456789", "ghijklmnop"), F.lit("@"),
                     F.translate(F.substr(noise, F.lit(21), F.lit(6)), "0123456789", "ghijklmnop"), F.lit(".example."), top)
    script = F.when(value.rlike(r"\p{IsCyrillic}"), F.array(*map(F.lit, CYRILLIC))).otherwise(F.array(*map(F.lit, LATIN)))
    syllable = lambda i: F.element_at(script, F.conv(F.substr(noise, i, F.lit(1)), 16, 10).cast("int") + 1)
    ending = F.when(female, F.when(value.rlike(r"\p{IsCyrillic}"), "на").otherwise("na")).otherwise("")
    # Each further draw has a syllable more, so there are always names left.
    name = F.initcap(F.concat(F.array_join(F.transform(F.sequence(F.lit(1), turn + 4), syllable), ""), ending))
    return (F.when(kind == "email", email).when(kind == "secret", F.substr(noise, F.lit(1), F.length(value)))
             .when(kind == "ip", F.concat_ws(".", *(octet(i) for i in range(4)))).when(kind == "card", card)
             .when(kind == "phone", phone).otherwise(name))


def _in_format(entity: Column, kind: Column, surrogate: Column) -> Column:
    """Write a surrogate with the original's spaces, brackets, dashes and letter case."""
    digits = F.regexp_replace(surrogate, r"\D", "")
    start = F.struct(F.lit(0).alias("used"), F.lit("").alias("text"))
    filled = F.aggregate(F.split(entity, ""), start, lambda done, c: F.when(
        c.rlike(r"^\d$"), F.struct((done["used"] + 1).alias("used"), F.concat(done["text"], F.substr(digits, done["used"] + 1, F.lit(1))).alias("text"))
    ).otherwise(F.struct(done["used"].alias("used"), F.concat(done["text"], c).alias("text"))))["text"]
    mixed = F.array_join(F.zip_with(F.split(entity, ""), F.split(surrogate, ""), lambda old, new: F.when(old.rlike("[A-F]"), F.upper(new)).otherwise(new)), "")
    secret = F.when(~entity.rlike("[A-F]"), surrogate).when(entity.rlike("[a-f]"), mixed).otherwise(F.upper(surrogate))
    return F.when(kind.isin("card", "phone"), filled).when(kind == "secret", secret).otherwise(surrogate)


def _format(kind: Column, value: Column) -> Column:
    """Entities of one format can stand in for each other."""
    digits = F.regexp_replace(value, r"\D", "")
    return F.when(kind.isin("card", "phone"), F.concat_ws(" ", kind, F.substr(value, F.lit(1), _kept_digits(digits) + value.startswith("+").cast("int")),
                                                          F.length(digits).cast("string"))).otherwise(kind)


def _traded(settled: DataFrame, left: DataFrame, key: str) -> DataFrame:
    """Let the entities that found no free value pass theirs around within their format.

    One settled entity of each such format takes part, so that nobody is alone.
    """
    form = _format(F.col("kind"), F.col("value"))
    left = left.select("kind", "value", form.alias("form"), F.col("value").alias("token"))
    partner = (settled.withColumn("form", form).join(left.select("form").distinct(), "form", "left_semi").groupBy("form")
                      .agg(F.min_by(F.struct("kind", "value", "surrogate"), "value").alias("p"))
                      .select("p.kind", "p.value", "form", F.col("p.surrogate").alias("token")))
    ring = stored(numbered(left.union(partner), [F.col("form"), F.sha2(F.concat(F.lit(key), "value"), 256), F.col("value")], "place", "ring"), "ring")
    ends = ring.groupBy("form").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    after = F.when(F.col("place") == F.col("last"), F.col("first")).otherwise(F.col("place") + 1)
    moved = ring.join(ends, "form").select("kind", "value", after.alias("place")).join(ring.select("place", F.col("token").alias("surrogate")), "place").drop("place")
    return settled.join(moved, ["kind", "value"], "left_anti").select("kind", "value", "surrogate").union(moved.select("kind", "value", "surrogate"))


def surrogate_dictionary(entities: DataFrame, key: str) -> DataFrame:
    """Give each of the distinct ``(kind, value)`` a ``surrogate`` that nothing else has.

    Entities whose surrogate is taken, by another entity or by a real value, are
    drawn again; the smallest value keeps a contested one.  In a format that is
    all but used up, such as short phone numbers, the last ones trade their own
    values, so every format comes to an end.  ``female`` marks first names of women.
    """
    entities = entities.groupBy("kind", "value").agg(F.max("female").alias("female"))
    drawn = entities.withColumn("turn", F.lit(0))
    for draw in range(DRAWS):
        noise = F.sha2(F.concat_ws("\u0001", F.lit(key), "kind", "value", F.col("turn").cast("string")), 512)
        columns = [F.col(c) for c in ("kind", "value", "female", "turn")]
        drawn = stored(drawn.select(*columns, noise.alias("noise")).select(*columns, _surrogate(*columns, F.col("noise")).alias("surrogate")), "surrogates")
        owner = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"), F.count("*").alias("claims"))
        real = drawn.select("kind", F.col("value").alias("surrogate"))
        clash = (owner.where("claims > 1").select("kind", "surrogate", "owner")
                      .union(owner.join(real, ["kind", "surrogate"]).select("kind", "surrogate", F.lit(None).cast("string").alias("owner"))))
        clash = stored(clash.groupBy("kind", "surrogate").agg(F.max(F.col("owner").isNull()).alias("real"), F.max("owner").alias("owner")), "clashes")
        if clash.isEmpty():
            return drawn.select("kind", "value", "surrogate")
        again = F.coalesce(F.col("real") | (F.col("owner") != F.col("value")), F.lit(False))
        judged = drawn.join(clash, ["kind", "surrogate"], "left").withColumn("again", again)
        drawn = judged.select("kind", "value", "female", (F.col("turn") + F.col("again").cast("int")).alias("turn"))
    return _traded(judged.where("not again"), judged.where("again"), key)


def _with_mentions(found: Column, text: Column) -> Column:
    """The pattern for a text in which ``found`` was detected: also further mentions of its people, by one word or two.

    A word that the text has in lower case too is an ordinary one and only
    replaced after a title.
    """
    before, after = LETTERS_AROUND
    words = F.array_distinct(F.flatten(F.transform(F.filter(found, lambda e: _kind(e) == "name"), lambda e: F.split(e, " "))))
    words = F.filter(words, lambda w: ~F.rlike(text, F.concat(F.lit(before), F.lower(w), F.lit(after))))
    either = F.concat(F.lit("(?:"), F.array_join(words, "|"), F.lit(")"))
    return F.when(F.size(words) > 0, F.concat(F.lit(f"{ANY}|{before}"), either, F.lit("(?: "), either, F.lit(f")?{after}"))).otherwise(ANY)


def replace_entities(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``doc_id, text, n_replaced, kinds`` with every detected entity replaced.

    Detected are e-mail addresses, hexadecimal secrets, IP addresses, card
    numbers, phone numbers with a country or area code, and names after a title,
    with all further mentions of those names in the same text.  Upper and lower
    case, spaces and dashes don't make another entity of an address or number.

    * Texts without entities come back as they are, null as null.
    * Repeated rows and rows without an id are treated one by one.
    """
    text = F.col(text_column).cast("string")
    base = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    hint = F.col("text").rlike(HINTS[0])
    for title in HINTS[1:]:
        hint = hint | F.col("text").contains(title)
    base = base.withColumn("found", F.when(hint, F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).otherwise(F.array()))
    female = F.regexp_extract_all("text", F.lit(rf"(?=\p{{Lu}})(?<=\b(?:{FEMALE_TITLES})\.? )\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?"), F.lit(0))
    some = F.size("found") > 0
    hits = stored(base.where(some).withColumns({"female": female, "pattern": _with_mentions(F.col("found"), F.col("text"))})
                      .withColumn("found", F.regexp_extract_all("text", "pattern", F.lit(0))).withColumn("row", F.monotonically_increasing_id()), "entities")
    kind, whole = _kind(F.col("entity")), F.col("entity")
    parts = F.when(F.col("kind") == "name", F.split("entity", " ")).otherwise(F.array("entity"))
    entity = (hits.select("row", F.posexplode("found").alias("place", "entity"), "female").withColumn("kind", kind)
                  .select("row", "place", "kind", (F.array_contains("female", whole) & whole.contains(" ")).alias("lady"), F.posexplode(parts).alias("part", "entity"))
                  .select("row", "place", "part", "entity", "kind", _normal(F.col("entity"), F.col("kind")).alias("value"),
                          (F.col("lady") & (F.col("part") == 0)).alias("female")))
    entity = stored(entity, "entity-places")
    named = surrogate_dictionary(entity.where("kind is not null"), key)
    written = F.coalesce(_in_format(F.col("entity"), F.col("kind"), F.col("surrogate")), "entity")
    joined = (entity.join(named, ["kind", "value"], "left").groupBy("row", "place")
                    .agg(F.array_sort(F.collect_list(F.struct("part", written.alias("new")))).alias("parts"), F.first("kind").alias("kind")))
    new = (joined.select("row", F.struct("place", F.array_join("parts.new", " ").alias("new"), "kind").alias("one"))
                 .groupBy("row").agg(F.array_sort(F.collect_list("one")).alias("new")))
    gaps = F.split("text", F.col("pattern"), -1)
    filled = F.array_join(F.zip_with(gaps, F.col("new.new"), lambda gap, word: F.concat(gap, F.coalesce(word, F.lit("")))), "")
    replaced = hits.join(new, "row").select("doc_id", filled.alias("text"), F.size(F.array_compact("new.kind")).alias("n_replaced"),
                                            F.array_sort(F.array_distinct(F.array_compact("new.kind"))).alias("kinds"))
    rest = base.where(~F.coalesce(some, F.lit(False))).select("doc_id", "text", F.lit(0).alias("n_replaced"), F.array().cast("array<string>").alias("kinds"))
    return replaced.union(rest)


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str = "change-me") -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_entities(read_table(spark, data_dir, "documents"), key)
