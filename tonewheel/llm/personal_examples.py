"""Synthetic labelled sentences for training a PII detector when no annotated data is available.

All values are randomly generated, not taken from real people. In a template, ``<kind|...>`` marks a
PII span, ``{a,b}`` is a random choice, and ``%6d`` expands to six characters from alphabet ``d``.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tonewheel.llm.personal_patterns import Span, iban_remainder

ALPHABETS = {
    "d": string.digits,
    "n": "123456789",
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "k": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$*?",
}
PERSONAL_TEMPLATES = (
    "{password,passwd,pwd,db_password,secret}{=,: , = }<secret|{%8p,%12p,%10a,%18h,%7l%2d,%24a}>",
    '{token,api_key,apikey,auth_token,secret,password}{=, = ,: }"<secret|{%32h,%40h,%24a,%40a}>"',
    "<secret|{AKIA%16k,ASIA%16k,AKIA%16u,AIza%35a,ghp_%36a,sk-%40a,sk_live_%24a,glpat-%20a}>",
    "{Bearer,the token is,secret key,password} <secret|{%32a,%40h,%20a,%32h}>",
    "{phone,tel.,call,call me on,mobile:,fax} <local_phone|{%3d-%3d-%4d,%3d %3d %4d,%10d}>",
    "<local_phone|(%3d) %3d-%4d>",
    "{SSN,ssn:,social security number,passport,taxpayer number} <national_id|{%3d-%2d-%4d,%9d}>",
    "<national_id|%3d-%2d-%4d>",
    "{IBAN ,account ,pay to ,}<iban|{DE00%18d,FR00%23d,GB00 %4u %4d %4d %4d %2d,ES00%20d}>",
    "{born,born on,date of birth:,DOB,birthday} <birth_date|{19%2d-0%1n-1%1d,%1n/1%1d/19%2d}>",
    "{from ,host ,}<ipv6|{2001:db8:%4h:%4h:%4h:%4h:%4h:%4h,fe80::%4h:%4h:%3h,2001:db8::%4h}>",
    "<masked_email|{%6l,%4l.%6l}{ [at] %7l [dot] ,(at)%5l(dot), at %6l dot }{com,org,net}>",
    "{lives at ,ship to ,}<street_address|%1n%2d %1u%6l {Street,Avenue,Road,Lane,St}>",
)
NON_PERSONAL_TEMPLATES = (
    "{commit,sha,checksum,sha256:,checksum =,revision,see} {%40h,%32h,%64h}",
    "{uuid,id:,request,id =} %8h-%4h-%4h-%4h-%12h",
    "{order,invoice,ticket,serial,isbn,order id:,total of} {%9d,%10d,%3d-%3d-%4d,%3d %3d %4d}",
    "{%9d,%10d,%11d,%12d}",
    "{order,invoice,ticket,serial} %3d-%2d-%4d",
    "{color,name,mode,title,Note,Example,width,file}{=,: , = }{%8l,%1u%9l,%6d,%5l.%3l,%5l_%6l}",
    '{label,name,path,type}{=, = ,: }"{%9l,%4l/%6l/%5l,%6l-%6l,%7l%1d}"',
    "{password,token,secret,key}{: , = }{required,optional,missing,expired,********,changed}",
    "{https,http}://%8l.example/{%6l/%4d/%9l,%5l-%6l-%4d-%7l}",
    "{%6l_%7l_%2d,%5l-%5l-%4d-%6l,%7l/%6l/%5l%1d,%1u%7l%1u%8l%1d,%8u_%8u,%9l-%9l}",
    "{released,updated on,due,published,date:,} {20%2d-0%1n-1%1d,%1n/1%1d/20%2d,19%2d-0%1n-1%1d}",
    "{at ,time ,lasted ,}{1%1d:%2d:%2d,%1d:%2d:%2d,%2d:%2d:%2d:%2d}",
    "{part ,model ,}{%2u%14d,%2u%2d %4d %4d %4d,%2u%20d}",
)
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def to_spans_array(spans: list[list[Span]]) -> pa.Array:
    """Convert lists of spans to an Arrow array of ``SPANS_TYPE``."""
    fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
    return pa.array(spans, pa.list_(pa.struct(fields)))


def generate_synthetic_examples(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Generate ``count`` rows, each with a synthetic ``text`` sentence and its PII ``spans``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    _generate_sentence(random.Random(seed))
                    for seed in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch({"text": texts, "spans": to_spans_array(spans)})

    seeds = spark.range(count, numPartitions=4)
    return seeds.mapInArrow(generate_batches, f"text string, spans {SPANS_TYPE}")


def _generate_sentence(rng: random.Random) -> tuple[str, list[Span]]:
    def make_filler() -> str:
        return " ".join(f"%{rng.randint(2, 9)}l" for _ in range(rng.randint(0, 5)))

    def expand_placeholder(match: re.Match) -> str:
        return "".join(rng.choices(ALPHABETS[match[2]], k=int(match[1])))

    text = f"{make_filler()} {rng.choice(PERSONAL_TEMPLATES + NON_PERSONAL_TEMPLATES)} {make_filler()}"
    text = re.sub(r"\{(.*?)\}", lambda match: rng.choice(match[1].split(",")), text)
    text = re.sub(r"%(\d+)(\w)", expand_placeholder, text)
    annotation = re.search(r"<(\w+)\|(.*)>", text)
    if not annotation:
        return text, []
    kind, value = annotation.groups()
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    span = Span(kind, annotation.start(), annotation.start() + len(value))
    return text.replace(annotation[0], value), [span]
