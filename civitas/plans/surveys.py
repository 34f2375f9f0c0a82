"""Birth-registration surveys: feature downloads to typed answers, validation and receipts.

Input ``respostas_pesquisa``: one row per downloaded feature version (the same feature can be
downloaded more than once, sometimes edited in between). Forms: ``cart`` registry office,
``det`` traffic department, ``cnes`` health facility.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.dates import from_epoch_millis
from civitas.functions.geo import make_point, point_wkt
from civitas.functions.hashing import row_checksum
from civitas.functions.numbers import is_negative_number
from civitas.functions.text import is_blank
from civitas.operators.relational import first_per_key, maybe_broadcast
from civitas.session import cut_lineage, new_run_dir, read_table
from civitas.sinks import tables as sink
from civitas.sources.features import parse_answer

ANSWERS = [f"resp_{i:02d}" for i in range(1, 9)]
LOCAL_SHIFT_HOURS = -3
NO_ANSWER = "Sem Resposta"


def response_versions(responses: DataFrame) -> DataFrame:
    """Distinct rows: equal in every column (nulls equal) means the same version."""
    return responses.distinct()


def survey_ingest(responses: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Typed new versions: ``data_resp`` as local time (UTC epoch ms cut to seconds, three hours
    earlier), a content checksum over the delivered values and a point where both coordinates
    exist. Versions whose checksum is already stored are left out, so a rerun adds nothing."""
    versions = response_versions(responses)
    typed = versions.select(
        "objectid", "globalid", "tp_form", "cod_estab", "respondente",
        from_epoch_millis(F.col("data_resp"), LOCAL_SHIFT_HOURS).alias("data_resp"),
        "x", "y", *ANSWERS,
        row_checksum([F.col(c) for c in versions.columns]).alias("checksumid"),
        # the survey service delivers y first; it is stored as the point's first coordinate
        point_wkt(make_point(F.col("y"), F.col("x"))).alias("shape"))
    if stored is not None:
        typed = typed.join(stored.select("checksumid").distinct(), "checksumid", "left_anti")
    return typed


INGEST_COLUMNS = ["objectid", "globalid", "tp_form", "cod_estab", "respondente", "data_resp", "x", "y", *ANSWERS]


def survey_answers_long(responses: DataFrame) -> DataFrame:
    """One row per response version and question (``resp_01`` to ``resp_08``), answers as text."""
    versions = response_versions(responses)
    pairs = F.array(*[F.struct(F.lit(q).alias("question"), F.lit(i).alias("position"),
                               F.col(q).cast("string").alias("answer")) for i, q in enumerate(ANSWERS, start=1)])
    return versions.select("globalid", "data_resp", F.inline(pairs))


def survey_answer_codes(responses: DataFrame) -> DataFrame:
    """Integer codes of non-blank answers: ``nao`` (any case) 0, ``sim`` 1, a whole number
    itself; anything else is flagged unreadable."""
    long = survey_answers_long(responses).where(~is_blank(F.col("answer")))
    code = parse_answer(F.col("answer"))
    return long.select("globalid", "data_resp", "question", "answer", code.alias("code"),
                       code.isNull().alias("unreadable"))


def survey_rejections(responses: DataFrame) -> DataFrame:
    """Per version: how many answers are negative numbers (comma as decimal point) and whether the
    response is rejected for it."""
    versions = response_versions(responses)
    negatives = sum(is_negative_number(F.col(q)).cast("int") for q in ANSWERS)
    return versions.select("objectid", "globalid", "data_resp", (negatives > 0).alias("rejected"),
                           negatives.cast("int").alias("negative_answers"))


def survey_results(responses: DataFrame) -> DataFrame:
    """How often each answer was given to each question, per form.

    Each feature counts once, with its latest version, and not at all if that one is rejected. Answers
    that cannot be read share one row without a code."""
    order = ["data_resp", "tp_form", *ANSWERS]
    latest = responses.groupBy("globalid").agg(F.max(F.struct(*order)).alias("last")).select("globalid", "last.*")
    rejected = F.exists(F.array(*[F.coalesce(is_negative_number(F.col(q)), F.lit(False)) for q in ANSWERS]), lambda answer: answer)
    answers = latest.where(~rejected).select("tp_form", F.inline(F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(q).cast("string").alias("answer")) for q in ANSWERS]))).where(~is_blank(F.col("answer")))
    counts = answers.groupBy("tp_form", "question", parse_answer(F.col("answer")).cast("long").alias("code")).agg(F.count("answer").alias("responses"))
    answered = F.sum("responses").over(Window.partitionBy("tp_form", "question"))
    return counts.withColumn("answered", answered).withColumn("percent", 100 * F.col("responses") / F.col("answered"))


LATEST_COLUMNS = ["globalid", "objectid", "tp_form", "cod_estab", "data_resp", *ANSWERS]


def survey_latest_version(responses: DataFrame) -> DataFrame:
    """Each feature's latest downloaded version (greatest ``data_resp``; null is oldest). An
    aggregate per global id, so repeated downloads never gather in one task."""
    rows = responses.select(*LATEST_COLUMNS)
    return first_per_key(rows, ["globalid"], ["data_resp"], descending=True)


def survey_facility_responses(responses: DataFrame, facilities: DataFrame) -> DataFrame:
    """Health-facility responses with the facility's name and city from its latest snapshot."""
    latest = first_per_key(facilities.select("co_unidade", "competencia", "no_fantasia", "co_municipio_gestor"),
                           ["co_unidade"], ["competencia"], descending=True)
    cnes = response_versions(responses).where(F.col("tp_form") == "cnes")
    joined = cnes.join(latest, cnes["cod_estab"] == latest["co_unidade"], "left")
    return joined.select("objectid", "globalid", "data_resp", "cod_estab", "no_fantasia", "co_municipio_gestor")


# ---------------------------------------------------------------- outbox


def route_recipients(answers: DataFrame, directory: DataFrame, forms: DataFrame) -> DataFrame:
    """Recipients per response: To = active contacts of the establishment (same form type and
    code) whose contact type is in the form's ``send_to`` list; Cc = active contacts with code
    999999; Bcc = active contacts with code 0. A rejection is sent to the Bcc list only; responses
    of unknown establishments get no message."""
    active = directory.where(F.coalesce(F.col("fl_ativo"), F.lit(False)))
    send_to = forms.select(F.col("tp_estalec").alias("tp_form"), F.explode(F.split("send_to", ",")).alias("contact_type")) \
        .select("tp_form", F.trim("contact_type").alias("contact_type")).distinct()
    to = active.join(maybe_broadcast(send_to), (active["tipo"] == send_to["tp_form"])
                     & (active["destinatario"] == send_to["contact_type"]), "inner") \
        .select(F.col("tipo"), F.col("codigo"), "email")
    to_lists = to.groupBy("tipo", "codigo").agg(F.array_sort(F.collect_set("email")).alias("to"))
    copies = active.where(F.col("codigo").isin(999999, 0)).groupBy("tipo").agg(
        F.array_sort(F.collect_set(F.when(F.col("codigo") == 999999, F.col("email")))).alias("cc"),
        F.array_sort(F.collect_set(F.when(F.col("codigo") == 0, F.col("email")))).alias("bcc"))
    known = answers.join(to_lists, (answers["tp_form"] == to_lists["tipo"])
                         & (answers["cod_estab"].try_cast("bigint") == to_lists["codigo"]), "inner").drop("tipo", "codigo")
    out = known.join(maybe_broadcast(copies), known["tp_form"] == copies["tipo"], "left").drop("tipo")
    empty = F.array().cast("array<string>")
    return out.select(
        "*",
        F.when(F.col("rejected"), empty).otherwise(F.col("to")).alias("_to"),
        F.when(F.col("rejected"), empty).otherwise(F.coalesce("cc", empty)).alias("_cc"),
        F.coalesce("bcc", empty).alias("_bcc"),
    ).drop("to", "cc", "bcc").withColumnsRenamed({"_to": "to", "_cc": "cc", "_bcc": "bcc"})


def _escape(c):
    return F.replace(F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                               F.lit(">"), F.lit("&gt;")), F.lit('"'), F.lit("&quot;"))


def render_messages(routed: DataFrame, questions: DataFrame) -> DataFrame:
    """Subject and HTML body: ordered question/answer pairs, an empty answer reads
    ``Sem Resposta``; dates day-first; answers are HTML-escaped."""
    q = questions.select(F.col("tp_estalec").alias("_form"), F.col("cod_pergunta").alias("question"),
                         F.col("ordem_pergunta").alias("position"), F.col("desc_pergunta").alias("text"))
    long = routed.select("objectid", "globalid", "tp_form", F.explode(F.array(*[
        F.struct(F.lit(a).alias("question"), F.col(a).cast("string").alias("answer")) for a in ANSWERS])).alias("a")) \
        .select("objectid", "globalid", "tp_form", "a.*")
    named = long.join(maybe_broadcast(q), (long["tp_form"] == q["_form"]) & (long["question"] == q["question"]), "inner") \
        .drop(q["question"]).drop("_form")
    shown = F.when(is_blank(F.col("answer")), F.lit(NO_ANSWER)).otherwise(_escape(F.col("answer")))
    item = F.format_string("<li><b>%s</b>: %s</li>", _escape(F.col("text")), shown)
    bodies = named.groupBy("objectid", "globalid").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", item.alias("html")))),
                                 lambda s: s["html"]), "").alias("_items"))
    out = routed.join(bodies, ["objectid", "globalid"], "left")
    when = F.coalesce(F.date_format(F.col("data_resp_local"), "dd/MM/yyyy HH:mm"), F.lit("sem data"))
    kind = F.when(F.col("rejected"), F.lit("rejeicao")).otherwise(F.lit("recibo"))
    subject = F.when(F.col("rejected"), F.format_string("Resposta rejeitada - %s - %s", F.col("cod_estab"), when)) \
        .otherwise(F.format_string("Recibo de resposta - %s - %s", F.col("cod_estab"), when))
    body = F.concat(F.lit("<html><body><p>"), subject, F.lit("</p><ul>"), F.coalesce("_items", F.lit("")),
                    F.lit("</ul></body></html>"))
    return out.select(F.col("objectid").alias("id_survey"), F.col("tp_form").alias("tp_survey"), "globalid",
                      kind.alias("kind"), "to", "cc", "bcc", subject.alias("subject"), body.alias("body_html"))


def build_outbox(responses: DataFrame, questions: DataFrame, directory: DataFrame, sent: DataFrame | None) -> DataFrame:
    """One receipt or rejection per unsent response version (by (form, object id) against the
    sent ledger), routed to the establishment's contacts and rendered. A response is rejected for the answers of the version that is sent."""
    latest = survey_latest_version(responses)
    negative = [F.coalesce(is_negative_number(F.col(q)), F.lit(False)) for q in ANSWERS]
    answers = latest.withColumn("rejected", F.exists(F.array(*negative), lambda answer: answer)) \
        .withColumn("data_resp_local", from_epoch_millis(F.col("data_resp"), LOCAL_SHIFT_HOURS))
    if sent is not None:
        answers = answers.join(sent.select(F.col("id_survey").alias("objectid"), F.col("tp_survey").alias("tp_form")),
                               ["objectid", "tp_form"], "left_anti")
    return render_messages(route_recipients(answers, directory, questions), questions)


def ledger_entries(outbox: DataFrame) -> DataFrame:
    """Sent-ledger rows for an outbox."""
    return outbox.select("id_survey", "tp_survey", F.lit("respostas_pesquisa").alias("nome_tabela")).distinct()


def fill_outbox(responses: DataFrame, questions: DataFrame, directory: DataFrame, target: str, run_ts: dt.datetime) -> DataFrame:
    """Store messages for all responses that have had none yet, and their ledger entries, below ``target``.

    ``mensagens`` and ``enviados`` appear in one commit. So a run that stops on the way leaves neither,
    and the next one writes the same messages; a run after a finished one writes none. Returns the
    messages of this run."""
    from civitas.plans.procurement import new_load_id

    spark = responses.sparkSession
    outbox = cut_lineage(build_outbox(responses, questions, directory, sink.read_together(spark, target, "enviados")))
    load_id = new_load_id(run_ts)
    sink.publish_together({"mensagens": sink.stamp(outbox, run_ts, ("dt_envio",)),
                           "enviados": sink.stamp(ledger_entries(outbox), run_ts, ("dt_envio",))}, target, load_id)
    return sink.read_together(spark, target, "mensagens", load_id)


# ---------------------------------------------------------------- jobs (spark, base folder)


def survey_ingest_job(spark: SparkSession, base: str, targets=None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Ingest into two stores (the main table and its copy) keyed by content checksum."""
    from civitas.plans.procurement import new_load_id

    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    targets = targets or [new_run_dir(spark, "surveys_main"), new_run_dir(spark, "surveys_copy")]
    responses = read_table(spark, base, "respostas_pesquisa")
    load_id = new_load_id(run_ts)
    for target in targets:
        new_rows = survey_ingest(responses, sink.read_all(spark, target))
        sink.insert_missing_into(new_rows, target, ["checksumid"], load_id)
    return survey_ingest(responses).select(*INGEST_COLUMNS)


def survey_answers_long_job(spark: SparkSession, base: str) -> DataFrame:
    return survey_answers_long(read_table(spark, base, "respostas_pesquisa"))


def survey_answer_codes_job(spark: SparkSession, base: str) -> DataFrame:
    return survey_answer_codes(read_table(spark, base, "respostas_pesquisa"))


def survey_rejections_job(spark: SparkSession, base: str) -> DataFrame:
    return survey_rejections(read_table(spark, base, "respostas_pesquisa"))


def survey_latest_version_job(spark: SparkSession, base: str) -> DataFrame:
    return survey_latest_version(read_table(spark, base, "respostas_pesquisa"))


def survey_facility_responses_job(spark: SparkSession, base: str) -> DataFrame:
    return survey_facility_responses(read_table(spark, base, "respostas_pesquisa"),
                                     read_table(spark, base, "estabelecimentos"))


def survey_results_job(spark: SparkSession, base: str) -> DataFrame:
    return survey_results(read_table(spark, base, "respostas_pesquisa"))
