"""Synthetic labeled examples for bootstrapping a PII model when a corpus has no annotations.

All values are randomly generated from the templates below; no real personal data is used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    get,
    length,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    xxhash64,
)

from tillhouse.llm.pii_candidates import luhn_sum

# Template placeholders for a random digit, letter and hex digit. "=" is replaced with a Luhn check digit.
PLACEHOLDERS = {
    "#": "0123456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "0123456789abcdef",
}

# Templates for the text before a value.
NEUTRAL_PREFIXES = (
    "",
    "~~~~ ~~ ",
    "~~~~~~, ~~~ ",
    "~~~~~.\n",
    "~~ ~~~~~~~: ",
    "~~~~ | ",
    "~~~ #### ~~ ",
)
EMAIL_PREFIXES = ("email: ", "E-mail ", "write to ", "contact ", "correo ")
IP_PREFIXES = ("IP ", "from host ", "server: ", "client address ", "login from ")
CARD_PREFIXES = (
    "card ",
    "Visa ",
    "credit card number: ",
    "Karte ",
    "debit card no. ",
    "tarjeta ",
)
PHONE_PREFIXES = (
    "call ",
    "Tel. ",
    "phone: ",
    "mobile ",
    "call us on ",
    "Fax ",
    "Telefon ",
    "téléphone : ",
)
NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "ISBN ",
    "serial number ",
    "tracking: ",
    "ref ",
    "id=",
    "total ",
    "sku ",
)
VERSION_PREFIXES = ("version ", "build ", "section ", "v", "~~~~~/")

# Templates for the text after a value. The numeric suffix provides negative examples of candidates that overmatch.
SUFFIXES = (
    "",
    ".",
    ". ~~~~ ~~",
    " ~~~ ~~~~~",
    ", ~~~~",
    "\n~~~~~",
    "! ~~~",
    " | ~~~~",
    " ####### ~~~",
)

EMAILS = (
    "~~~~.~~~@~~~~~.example",
    "~~~##@~~~~.~~~",
    "~~é~.~~@~~~~.~~",
    "~~~ü~@~~ñ~~.~~~",
    "~~~~ @ ~~~~~.~~~",
)
OBFUSCATED_EMAILS = (
    "~~~~ [at] ~~~~~ [dot] ~~~",
    "~~~.~~(at)~~~~.~~",
    "~~~~#[at]~~~~[dot]~~~",
)
IPS = ("1##.##.#.1##", "##.1##.2#.##", "20#.1##.1##.#", "#.#.##.##")
OTHER_IPS = (
    "1##[.]##[.]#[.]1##",
    "2001:db8:^^^^:^^^^:^^^:^^^^:^^:^^^^",
    "2001:db8::^^^^:^^",
    "fe80::^^^:^^^^:^^^^",
)
CARDS = (
    "4##############=",
    "5### #### #### ###=",
    "4###-####-####-###=",
    "37## ###### ####=",
    "6###.####.####.###=",
)
LONG_NUMBERS = (
    "################",
    "#### #### #### ####",
    "#############",
    "####-####-####-####",
    "##################",
)
PHONES = (
    "+1 (###) ###-####",
    "+## ## #### ####",
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
)
BARE_NUMBERS = (
    "##########",
    "0### #######",
    "### ### ###",
    "###########",
    "#########",
    "####-####",
)
HARD_NEGATIVES = (
    *(
        "~~~~@2x.png",
        "~~~-~~@3x.jpg",
        "~~~~~@#.##.#",
        "## @ #.##",
        "~~~~ @ ##.##",
        "1#:##:##",
        "^^:^^:^^:^^:^^:^^",
    ),
    *(
        "3##.4##.5##.6##",
        "#.9##.###.###",
        "20##-0#-1# 1#",
        "19##-20##",
        "$### ### ###",
        "### ### ### EUR",
    ),
    *(
        "^^a##########f^^^^",
        "^^c###############d^^",
        "0.#############",
        "~~~/##########",
        "#### #### ####",
    ),
)

# (PII kind, value templates, prefix templates). An empty kind marks negative examples.
EXAMPLE_SPECS = (
    ("email", EMAILS + OBFUSCATED_EMAILS, NEUTRAL_PREFIXES + EMAIL_PREFIXES),
    ("ip", IPS + OTHER_IPS, NEUTRAL_PREFIXES + IP_PREFIXES),
    ("card", CARDS, NEUTRAL_PREFIXES + CARD_PREFIXES),
    ("card", LONG_NUMBERS, CARD_PREFIXES),
    ("phone", PHONES, NEUTRAL_PREFIXES + PHONE_PREFIXES),
    ("phone", BARE_NUMBERS, PHONE_PREFIXES),
    ("", LONG_NUMBERS + BARE_NUMBERS, NEUTRAL_PREFIXES),
    ("", LONG_NUMBERS + BARE_NUMBERS + CARDS + PHONES[3:], NON_PII_PREFIXES),
    ("", IPS, VERSION_PREFIXES),
    ("", HARD_NEGATIVES, NEUTRAL_PREFIXES),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` short texts for ``fit_pii``, each containing one PII value or one hard negative."""

    def seeded_hash(*salts: Column | str) -> Column:
        return xxhash64("id", lit(seed), *map(lit, salts))

    def random_choice(options: Column, salt: str) -> Column:
        return get(options, pmod(seeded_hash(salt), size(options)).cast("int"))

    def render_template(name: str) -> Column:
        alphabets = create_map(
            *(lit(text) for entry in PLACEHOLDERS.items() for text in entry)
        )

        def fill_placeholder(symbol: Column, index: Column) -> Column:
            alphabet = coalesce(try_element_at(alphabets, symbol), symbol)
            return substr(
                alphabet,
                (pmod(seeded_hash(name, index), length(alphabet)) + 1).cast("int"),
                lit(1),
            )

        return array_join(
            transform(regexp_extract_all(name, lit("(?s)."), 0), fill_placeholder), ""
        )

    def to_array(options: tuple[str, ...]) -> Column:
        return split(lit("\t".join(options)), "\t")

    specs = [
        struct(
            lit(kind).alias("kind"),
            to_array(templates).alias("layouts"),
            to_array(prefixes).alias("leads"),
        )
        for kind, templates, prefixes in EXAMPLE_SPECS
    ]
    options = {
        "before": col("recipe.leads"),
        "value": col("recipe.layouts"),
        "after": to_array(SUFFIXES),
    }
    check_digit = pmod(-luhn_sum(translate("value", "=", "0")), lit(10)).cast("string")
    examples = (
        spark.range(count)
        .withColumn("recipe", random_choice(array(*specs), "recipe"))
        .withColumns(
            {name: random_choice(choices, name) for name, choices in options.items()}
        )
        .withColumns({name: render_template(name) for name in options})
        .withColumn("value", replace("value", lit("="), check_digit))
    )
    start = length("before")
    span = struct(
        col("recipe.kind"), start.alias("start"), (start + length("value")).alias("end")
    )
    spans = F.filter(array(span), lambda annotation: annotation["kind"] != "")
    return examples.select(
        col("id").alias("doc_id"), concat(*options).alias("text"), spans.alias("spans")
    )
