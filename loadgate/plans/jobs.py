"""Ready-to-run jobs over a folder of exports, dictionary and specs.

Each job takes a ``SparkSession`` and the folder holding ``<table>.parquet``
files (the source exports ``src_*``, ``dict_columns``, ``dict_constraints``,
``load_specs`` and ``run_registry``) and returns a DataFrame. Jobs that write
(loads, reject messages, merged tables) write under a new folder inside the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.contract import DATE, NUMBER, TEXT, Check, ColumnSpec, ForeignKey, LoadSpec, TableContract
from loadgate.functions.dates import legacy_timestamp
from loadgate.operators import audit, conform, discovery, keys, matching, people, profiling, rules, versions
from loadgate.plans import load as loads
from loadgate.plans import reports, specs
from loadgate.plans.schema import TARGET_OWNER, Schema
from loadgate.plans.validate import validate
from loadgate.session import stored, work_folder
from loadgate.sources import catalog, rejects
from loadgate.sources.files import delimited_tables
from loadgate.sources.tables import ParquetTargets, parquet_tables

RUN_NO = 10

SOURCES = (
    "src_municipalities", "src_plans", "src_people", "src_cooperatives",
    "src_addresses", "src_providers", "src_contracts", "src_members",
)

MEMBER_KEY = "cd_beneficiario"

# Columns of the eight source exports, (name, is_text), in export order; the SQL statements of
# the profiling jobs below is written out column by column from this list.
EXPORT_COLUMNS = {
    "src_municipalities": [("cd_munic", False), ("nm_munic", True), ("sg_uf", True), ("cd_ibge", True),
                           ("dt_criacao", True)],
    "src_plans": [("cd_plano", False), ("nm_plano", True), ("cd_abrangencia", True), ("sg_rede", True),
                  ("tp_contratacao", True), ("vl_mensalidade", True), ("dt_registro", True)],
    "src_people": [("cd_pessoa", False), ("nm_pessoa", True), ("tp_pessoa", True), ("nr_cpf_cnpj", True),
                   ("dt_nascimento", True), ("sg_sexo", True), ("nm_mae", True), ("ds_email", True),
                   ("export_batch", False), ("exported_at", False)],
    "src_cooperatives": [("cd_coop", False), ("nm_coop", True), ("cd_munic", False), ("nr_banco", True),
                         ("dt_fundacao", True), ("ie_ativa", True)],
    "src_addresses": [("cd_end", False), ("cd_pessoa", False), ("cd_munic", False), ("tp_endereco", True),
                      ("ds_logradouro", True), ("nr_numero", True), ("ds_complemento", True), ("nm_bairro", True),
                      ("nr_cep", True), ("export_batch", False), ("exported_at", False)],
    "src_providers": [("cd_prest", False), ("cd_pessoa", False), ("cd_coop", False), ("cd_uf_crm", True),
                      ("nr_crm", True), ("tp_conselho", True), ("tp_prestador", True), ("dt_credenciamento", True),
                      ("dt_descredenciamento", True), ("export_batch", False), ("exported_at", False)],
    "src_contracts": [("cd_contrato_venda", False), ("cd_coop", False), ("cd_plano", False),
                      ("nm_contratante", True), ("tp_contrato", True), ("dt_venda", True), ("dt_cancelamento", True),
                      ("qt_vidas", True), ("export_batch", False), ("exported_at", False)],
    "src_members": [("cd_beneficiario", False), ("cd_carteira", True), ("cd_coop", False), ("cd_coop_atend", False),
                    ("cd_contrato_venda", False), ("cd_pessoa", False), ("tp_dependencia", True),
                    ("dt_inclusao", True), ("dt_exclusao", True), ("ie_situacao", True), ("dt_atualizacao", True),
                    ("export_batch", False), ("exported_at", False)],
}

# The 64-bit integer columns of the exports (codes and references).
EXPORT_BIGINT_COLUMNS = [(t, c) for t, cols in EXPORT_COLUMNS.items() for c, text in cols
                         if not text and c not in ("export_batch", "exported_at")]

# The validation chain of the whole schema in DuckDB SQL, an independent statement of the
# rules used as a reference in tests; queries below append their final SELECT to it.
SCHEMA_OUTCOMES_SQL = (Path(__file__).with_name("schema_outcomes.sql")).read_text()


def _schema(spark: SparkSession, folder: str) -> Schema:
    return Schema.from_folder(spark, folder, TARGET_OWNER)


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    read = parquet_tables(spark, folder)
    return {name: read(name) for name in SOURCES}


def _source_with_contract(schema: Schema) -> dict[str, tuple[DataFrame, TableContract]]:
    return {s.target_table: (schema.tables(s.source_table), schema.contract(s.target_table))
            for s in schema.specs}


# ------------------------------------------------------------------ dictionary


def catalog_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.column_limits(parquet_tables(spark, folder)("dict_columns"), TARGET_OWNER)


CATALOG_COLUMN_LIMITS_SQL = r"""
SELECT DISTINCT table_name, column_name, data_type,
  CAST(CASE WHEN data_type = 'VARCHAR2' THEN data_length ELSE coalesce(data_precision, 22) END AS BIGINT) AS max_length
FROM dict_columns WHERE owner = 'HEALTHREG' AND data_type IN ('VARCHAR2', 'NUMBER')
"""


def catalog_text_widths(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.text_widths(parquet_tables(spark, folder)("dict_columns"), TARGET_OWNER)


CATALOG_TEXT_WIDTHS_SQL = r"""
SELECT DISTINCT table_name, column_name, CAST(data_length AS BIGINT) AS data_length
FROM dict_columns WHERE owner = 'HEALTHREG' AND data_type = 'VARCHAR2'
"""


def catalog_column_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.column_defaults(parquet_tables(spark, folder)("dict_columns"), TARGET_OWNER)


CATALOG_COLUMN_DEFAULTS_SQL = r"""
SELECT DISTINCT table_name, column_name, data_type,
  CASE WHEN regexp_matches(trim(data_default), '^''.*''$')
       THEN replace(substr(trim(data_default), 2, length(trim(data_default)) - 2), '''''', '''')
       ELSE trim(data_default) END AS default_value
FROM dict_columns
WHERE owner = 'HEALTHREG' AND data_type IN ('VARCHAR2', 'NUMBER') AND data_default IS NOT NULL
"""


def catalog_check_rules(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.check_rules(parquet_tables(spark, folder)("dict_constraints"), TARGET_OWNER)


CATALOG_CHECK_RULES_SQL = r"""
SELECT DISTINCT table_name, constraint_name, search_condition FROM dict_constraints
WHERE owner = 'HEALTHREG' AND constraint_type = 'C' AND status = 'ENABLED'
"""


# ------------------------------------------------------------------ conforming members


def _members(spark: SparkSession, folder: str) -> tuple[Schema, DataFrame, TableContract]:
    schema = _schema(spark, folder)
    return schema, schema.source("MEMBERS"), schema.contract("MEMBERS")


def conform_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    _, src, contract = _members(spark, folder)
    return conform.conform_missing_columns(src, contract)


CONFORM_MISSING_COLUMNS_SQL = r"""
SELECT cd_beneficiario AS CD_BENEFICIARIO, cd_carteira AS CD_CARTEIRA, cd_coop AS CD_COOP,
  cd_coop_atend AS CD_COOP_ATEND, cd_contrato_venda AS CD_CONTRATO_VENDA, cd_pessoa AS CD_PESSOA,
  tp_dependencia AS TP_DEPENDENCIA, dt_inclusao AS DT_INCLUSAO, dt_exclusao AS DT_EXCLUSAO,
  ie_situacao AS IE_SITUACAO, dt_atualizacao AS DT_ATUALIZACAO, CAST(NULL AS VARCHAR) AS TP_ORIGEM
FROM src_members
"""


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    _, src, contract = _members(spark, folder)
    filled = conform.fill_defaults(conform.conform_missing_columns(src, contract), contract)
    return filled.select("CD_BENEFICIARIO", "TP_DEPENDENCIA", "IE_SITUACAO", "TP_ORIGEM")


FILL_DEFAULTS_SQL = r"""
SELECT cd_beneficiario AS CD_BENEFICIARIO, CASE WHEN tp_dependencia IS NULL OR regexp_matches(tp_dependencia, '^\s*$') THEN 'T' ELSE tp_dependencia END AS TP_DEPENDENCIA,
  CASE WHEN ie_situacao IS NULL OR regexp_matches(ie_situacao, '^\s*$') THEN 'A' ELSE ie_situacao END AS IE_SITUACAO, 'MIGRACAO' AS TP_ORIGEM FROM src_members
"""


def conform_dates(spark: SparkSession, folder: str) -> DataFrame:
    _, src, contract = _members(spark, folder)
    dated = conform.conform_dates(conform.conform_missing_columns(src, contract), contract)
    return dated.select(
        F.col("CD_BENEFICIARIO").alias("cd_beneficiario"), F.col("DT_INCLUSAO").alias("dt_inclusao"),
        F.col("DT_EXCLUSAO").alias("dt_exclusao"), F.col("DT_ATUALIZACAO").alias("dt_atualizacao"),
    )


CONFORM_DATES_SQL = r"""
SELECT cd_beneficiario, CASE WHEN regexp_matches(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS dt_inclusao, CASE WHEN regexp_matches(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS dt_exclusao,
  CASE WHEN regexp_matches(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS dt_atualizacao FROM src_members
"""


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    schema = _schema(spark, folder)
    contract = schema.contract("PLANS")
    dtype = contract.column("VL_MENSALIDADE").spark_type
    plans = schema.source("PLANS").select("cd_plano", F.col("vl_mensalidade").alias("vl_text"))
    return conform.convert_number_text(plans, "vl_text", dtype, "vl_mensalidade", "status")


CONFORM_TYPES_SQL = r"""
SELECT cd_plano, vl_text,
  CASE WHEN status = 'ok' THEN TRY_CAST(t AS DECIMAL(10,2)) END AS vl_mensalidade, status
FROM (SELECT cd_plano, vl_mensalidade AS vl_text, t,
        CASE WHEN t IS NULL OR t = '' THEN 'null'
             WHEN NOT regexp_matches(t, '^[+-]?\d+(\.\d+)?$') THEN 'type'
             WHEN TRY_CAST(t AS DECIMAL(10,2)) IS NULL THEN 'length' ELSE 'ok' END AS status
      FROM (SELECT cd_plano, vl_mensalidade, regexp_replace(vl_mensalidade, '^\s+|\s+$', '', 'g') AS t FROM src_plans))
"""


def _filled_members(spark: SparkSession, folder: str) -> tuple[DataFrame, TableContract]:
    _, src, contract = _members(spark, folder)
    return conform.fill_defaults(conform.conform_missing_columns(src, contract), contract), contract


def length_accept(spark: SparkSession, folder: str) -> DataFrame:
    df, contract = _filled_members(spark, folder)
    return rules.length_accept(df, contract)


LENGTH_ACCEPT_SQL = r"""
SELECT * FROM (SELECT cd_beneficiario AS CD_BENEFICIARIO, cd_carteira AS CD_CARTEIRA, cd_coop AS CD_COOP,
  cd_coop_atend AS CD_COOP_ATEND, cd_contrato_venda AS CD_CONTRATO_VENDA, cd_pessoa AS CD_PESSOA,
  CASE WHEN tp_dependencia IS NULL OR regexp_matches(tp_dependencia, '^\s*$') THEN 'T' ELSE tp_dependencia END AS TP_DEPENDENCIA, dt_inclusao AS DT_INCLUSAO, dt_exclusao AS DT_EXCLUSAO,
  CASE WHEN ie_situacao IS NULL OR regexp_matches(ie_situacao, '^\s*$') THEN 'A' ELSE ie_situacao END AS IE_SITUACAO, dt_atualizacao AS DT_ATUALIZACAO, 'MIGRACAO' AS TP_ORIGEM
FROM src_members) WHERE coalesce(abs(CD_BENEFICIARIO) < 1e12, true) AND coalesce(abs(CD_COOP) < 1e4, true)
  AND coalesce(abs(CD_COOP_ATEND) < 1e4, true) AND coalesce(abs(CD_CONTRATO_VENDA) < 1e12, true)
  AND coalesce(abs(CD_PESSOA) < 1e12, true) AND coalesce(length(CD_CARTEIRA) <= 17, true)
  AND coalesce(length(TP_DEPENDENCIA) <= 1, true) AND coalesce(length(IE_SITUACAO) <= 1, true)
  AND coalesce(length(TP_ORIGEM) <= 10, true)
"""


def length_reject(spark: SparkSession, folder: str) -> DataFrame:
    df, contract = _filled_members(spark, folder)
    return rules.length_reject(df, contract)


LENGTH_REJECT_SQL = r"""
SELECT * FROM (SELECT cd_beneficiario AS CD_BENEFICIARIO, cd_carteira AS CD_CARTEIRA, cd_coop AS CD_COOP,
  cd_coop_atend AS CD_COOP_ATEND, cd_contrato_venda AS CD_CONTRATO_VENDA, cd_pessoa AS CD_PESSOA,
  CASE WHEN tp_dependencia IS NULL OR regexp_matches(tp_dependencia, '^\s*$') THEN 'T' ELSE tp_dependencia END AS TP_DEPENDENCIA, dt_inclusao AS DT_INCLUSAO, dt_exclusao AS DT_EXCLUSAO,
  CASE WHEN ie_situacao IS NULL OR regexp_matches(ie_situacao, '^\s*$') THEN 'A' ELSE ie_situacao END AS IE_SITUACAO, dt_atualizacao AS DT_ATUALIZACAO, 'MIGRACAO' AS TP_ORIGEM
FROM src_members) WHERE NOT (coalesce(abs(CD_BENEFICIARIO) < 1e12, true) AND coalesce(abs(CD_COOP) < 1e4, true)
  AND coalesce(abs(CD_COOP_ATEND) < 1e4, true) AND coalesce(abs(CD_CONTRATO_VENDA) < 1e12, true)
  AND coalesce(abs(CD_PESSOA) < 1e12, true) AND coalesce(length(CD_CARTEIRA) <= 17, true)
  AND coalesce(length(TP_DEPENDENCIA) <= 1, true) AND coalesce(length(IE_SITUACAO) <= 1, true)
  AND coalesce(length(TP_ORIGEM) <= 10, true))
"""


def length_accept_strict(spark: SparkSession, folder: str) -> DataFrame:
    df, contract = _filled_members(spark, folder)
    return rules.length_accept(df, contract, nulls="reject")


LENGTH_ACCEPT_STRICT_SQL = r"""
SELECT * FROM (SELECT cd_beneficiario AS CD_BENEFICIARIO, cd_carteira AS CD_CARTEIRA, cd_coop AS CD_COOP,
  cd_coop_atend AS CD_COOP_ATEND, cd_contrato_venda AS CD_CONTRATO_VENDA, cd_pessoa AS CD_PESSOA,
  CASE WHEN tp_dependencia IS NULL OR regexp_matches(tp_dependencia, '^\s*$') THEN 'T' ELSE tp_dependencia END AS TP_DEPENDENCIA, dt_inclusao AS DT_INCLUSAO, dt_exclusao AS DT_EXCLUSAO,
  CASE WHEN ie_situacao IS NULL OR regexp_matches(ie_situacao, '^\s*$') THEN 'A' ELSE ie_situacao END AS IE_SITUACAO, dt_atualizacao AS DT_ATUALIZACAO, 'MIGRACAO' AS TP_ORIGEM
FROM src_members) WHERE coalesce((abs(CD_BENEFICIARIO) < 1e12) AND (abs(CD_COOP) < 1e4) AND (abs(CD_COOP_ATEND) < 1e4)
  AND (abs(CD_CONTRATO_VENDA) < 1e12) AND (abs(CD_PESSOA) < 1e12) AND length(CD_CARTEIRA) <= 17
  AND length(TP_DEPENDENCIA) <= 1 AND length(IE_SITUACAO) <= 1 AND length(TP_ORIGEM) <= 10, false)
"""


def _checkable(schema: Schema, table: str) -> tuple[DataFrame, TableContract]:
    contract = schema.contract(table)
    src = schema.source(table)
    df = conform.conform_dates(conform.fill_defaults(conform.conform_missing_columns(src, contract), contract),
                               contract)
    return df, contract


def check_accept(spark: SparkSession, folder: str) -> DataFrame:
    schema = _schema(spark, folder)
    df, contract = _checkable(schema, "MEMBERS")
    return rules.check_accept(df, contract.ordered_checks())


CHECK_ACCEPT_SQL = r"""
SELECT * FROM (SELECT cd_beneficiario AS CD_BENEFICIARIO, cd_carteira AS CD_CARTEIRA, cd_coop AS CD_COOP,
  cd_coop_atend AS CD_COOP_ATEND, cd_contrato_venda AS CD_CONTRATO_VENDA, cd_pessoa AS CD_PESSOA,
  CASE WHEN tp_dependencia IS NULL OR regexp_matches(tp_dependencia, '^\s*$') THEN 'T' ELSE tp_dependencia END AS TP_DEPENDENCIA, CASE WHEN regexp_matches(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_INCLUSAO, CASE WHEN regexp_matches(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_EXCLUSAO,
  CASE WHEN ie_situacao IS NULL OR regexp_matches(ie_situacao, '^\s*$') THEN 'A' ELSE ie_situacao END AS IE_SITUACAO, CASE WHEN regexp_matches(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_ATUALIZACAO, 'MIGRACAO' AS TP_ORIGEM
FROM src_members) WHERE coalesce(DT_EXCLUSAO IS NULL OR DT_EXCLUSAO >= DT_INCLUSAO, false) AND coalesce(DT_INCLUSAO IS NOT NULL, false) AND coalesce(IE_SITUACAO IN ('A','S','C'), IE_SITUACAO IS NULL) AND coalesce(TP_DEPENDENCIA IN ('T','C','F','A','O'), TP_DEPENDENCIA IS NULL)
"""


def check_violations(spark: SparkSession, folder: str) -> DataFrame:
    schema = _schema(spark, folder)
    df, contract = _checkable(schema, "MEMBERS")
    return rules.check_violations(df, contract.ordered_checks())


CHECK_VIOLATIONS_SQL = r"""
SELECT 'C_BEN_DATAS' AS constraint_name, CAST(count(*) FILTER (WHERE NOT (coalesce(DT_EXCLUSAO IS NULL OR DT_EXCLUSAO >= DT_INCLUSAO, false))) AS BIGINT) AS n_violations, CAST(count(*) FILTER (WHERE coalesce(DT_EXCLUSAO IS NULL OR DT_EXCLUSAO >= DT_INCLUSAO, false)) AS BIGINT) AS n_passing FROM (SELECT cd_beneficiario AS CD_BENEFICIARIO, cd_carteira AS CD_CARTEIRA, cd_coop AS CD_COOP,
  cd_coop_atend AS CD_COOP_ATEND, cd_contrato_venda AS CD_CONTRATO_VENDA, cd_pessoa AS CD_PESSOA,
  CASE WHEN tp_dependencia IS NULL OR regexp_matches(tp_dependencia, '^\s*$') THEN 'T' ELSE tp_dependencia END AS TP_DEPENDENCIA, CASE WHEN regexp_matches(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_INCLUSAO, CASE WHEN regexp_matches(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_EXCLUSAO,
  CASE WHEN ie_situacao IS NULL OR regexp_matches(ie_situacao, '^\s*$') THEN 'A' ELSE ie_situacao END AS IE_SITUACAO, CASE WHEN regexp_matches(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_ATUALIZACAO, 'MIGRACAO' AS TP_ORIGEM
FROM src_members) UNION ALL SELECT 'C_BEN_DTINC_NN' AS constraint_name, CAST(count(*) FILTER (WHERE NOT (coalesce(DT_INCLUSAO IS NOT NULL, false))) AS BIGINT) AS n_violations, CAST(count(*) FILTER (WHERE coalesce(DT_INCLUSAO IS NOT NULL, false)) AS BIGINT) AS n_passing FROM (SELECT cd_beneficiario AS CD_BENEFICIARIO, cd_carteira AS CD_CARTEIRA, cd_coop AS CD_COOP,
  cd_coop_atend AS CD_COOP_ATEND, cd_contrato_venda AS CD_CONTRATO_VENDA, cd_pessoa AS CD_PESSOA,
  CASE WHEN tp_dependencia IS NULL OR regexp_matches(tp_dependencia, '^\s*$') THEN 'T' ELSE tp_dependencia END AS TP_DEPENDENCIA, CASE WHEN regexp_matches(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_INCLUSAO, CASE WHEN regexp_matches(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_EXCLUSAO,
  CASE WHEN ie_situacao IS NULL OR regexp_matches(ie_situacao, '^\s*$') THEN 'A' ELSE ie_situacao END AS IE_SITUACAO, CASE WHEN regexp_matches(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_ATUALIZACAO, 'MIGRACAO' AS TP_ORIGEM
FROM src_members) UNION ALL SELECT 'C_BEN_SITUACAO' AS constraint_name, CAST(count(*) FILTER (WHERE NOT (coalesce(IE_SITUACAO IN ('A','S','C'), IE_SITUACAO IS NULL))) AS BIGINT) AS n_violations, CAST(count(*) FILTER (WHERE coalesce(IE_SITUACAO IN ('A','S','C'), IE_SITUACAO IS NULL)) AS BIGINT) AS n_passing FROM (SELECT cd_beneficiario AS CD_BENEFICIARIO, cd_carteira AS CD_CARTEIRA, cd_coop AS CD_COOP,
  cd_coop_atend AS CD_COOP_ATEND, cd_contrato_venda AS CD_CONTRATO_VENDA, cd_pessoa AS CD_PESSOA,
  CASE WHEN tp_dependencia IS NULL OR regexp_matches(tp_dependencia, '^\s*$') THEN 'T' ELSE tp_dependencia END AS TP_DEPENDENCIA, CASE WHEN regexp_matches(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_INCLUSAO, CASE WHEN regexp_matches(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_EXCLUSAO,
  CASE WHEN ie_situacao IS NULL OR regexp_matches(ie_situacao, '^\s*$') THEN 'A' ELSE ie_situacao END AS IE_SITUACAO, CASE WHEN regexp_matches(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_ATUALIZACAO, 'MIGRACAO' AS TP_ORIGEM
FROM src_members) UNION ALL SELECT 'C_BEN_TPDEP' AS constraint_name, CAST(count(*) FILTER (WHERE NOT (coalesce(TP_DEPENDENCIA IN ('T','C','F','A','O'), TP_DEPENDENCIA IS NULL))) AS BIGINT) AS n_violations, CAST(count(*) FILTER (WHERE coalesce(TP_DEPENDENCIA IN ('T','C','F','A','O'), TP_DEPENDENCIA IS NULL)) AS BIGINT) AS n_passing FROM (SELECT cd_beneficiario AS CD_BENEFICIARIO, cd_carteira AS CD_CARTEIRA, cd_coop AS CD_COOP,
  cd_coop_atend AS CD_COOP_ATEND, cd_contrato_venda AS CD_CONTRATO_VENDA, cd_pessoa AS CD_PESSOA,
  CASE WHEN tp_dependencia IS NULL OR regexp_matches(tp_dependencia, '^\s*$') THEN 'T' ELSE tp_dependencia END AS TP_DEPENDENCIA, CASE WHEN regexp_matches(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_INCLUSAO, CASE WHEN regexp_matches(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_EXCLUSAO,
  CASE WHEN ie_situacao IS NULL OR regexp_matches(ie_situacao, '^\s*$') THEN 'A' ELSE ie_situacao END AS IE_SITUACAO, CASE WHEN regexp_matches(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_ATUALIZACAO, 'MIGRACAO' AS TP_ORIGEM
FROM src_members)
"""


def check_waivers(spark: SparkSession, folder: str) -> DataFrame:
    schema = _schema(spark, folder)
    df, contract = _checkable(schema, "PROVIDERS")
    every = schema.catalog.checks("PROVIDERS")
    return rules.waiver_effect(df, every, schema.spec("PROVIDERS").waived_checks)


CHECK_WAIVERS_SQL = r"""
WITH p AS (
  SELECT CASE WHEN tp_prestador IS NULL OR regexp_matches(tp_prestador, '^\s*$') THEN 'M' ELSE tp_prestador END AS TP_PRESTADOR, tp_conselho AS TP_CONSELHO, cd_uf_crm AS CD_UF_CRM,
         nr_crm AS NR_CRM, CASE WHEN regexp_matches(regexp_replace(dt_credenciamento, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_credenciamento, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_CREDENCIAMENTO, CASE WHEN regexp_matches(regexp_replace(dt_descredenciamento, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$') THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_descredenciamento, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_DESCREDENCIAMENTO
  FROM src_providers),
r AS (SELECT
  coalesce(TP_PRESTADOR IN ('M','C','H','L'), TP_PRESTADOR IS NULL)
    AND coalesce(DT_DESCREDENCIAMENTO IS NULL OR DT_DESCREDENCIAMENTO >= DT_CREDENCIAMENTO, false) AS enforced,
  coalesce(TP_CONSELHO IS NOT NULL, false) AND coalesce(CD_UF_CRM IS NOT NULL, false)
    AND coalesce(NR_CRM IS NOT NULL, false) AS waived
  FROM p)
SELECT CAST(count(*) AS BIGINT) AS n_input, CAST(count(*) FILTER (WHERE enforced) AS BIGINT) AS n_pass_enforced,
  CAST(count(*) FILTER (WHERE enforced AND waived) AS BIGINT) AS n_pass_all FROM r
"""


def domain_check(spark: SparkSession, folder: str) -> DataFrame:
    df, _ = _filled_members(spark, folder)
    allowed = ["T", "C", "F", "A", "O"]
    return df.select("CD_BENEFICIARIO", "TP_DEPENDENCIA",
                     rules.domain_check("TP_DEPENDENCIA", allowed).alias("passes"))


DOMAIN_CHECK_SQL = r"""
SELECT CD_BENEFICIARIO, TP_DEPENDENCIA,
  coalesce(TP_DEPENDENCIA IN ('T','C','F','A','O'), TP_DEPENDENCIA IS NULL) AS passes FROM (SELECT cd_beneficiario AS CD_BENEFICIARIO, cd_carteira AS CD_CARTEIRA, cd_coop AS CD_COOP,
  cd_coop_atend AS CD_COOP_ATEND, cd_contrato_venda AS CD_CONTRATO_VENDA, cd_pessoa AS CD_PESSOA,
  CASE WHEN tp_dependencia IS NULL OR regexp_matches(tp_dependencia, '^\s*$') THEN 'T' ELSE tp_dependencia END AS TP_DEPENDENCIA, dt_inclusao AS DT_INCLUSAO, dt_exclusao AS DT_EXCLUSAO,
  CASE WHEN ie_situacao IS NULL OR regexp_matches(ie_situacao, '^\s*$') THEN 'A' ELSE ie_situacao END AS IE_SITUACAO, dt_atualizacao AS DT_ATUALIZACAO, 'MIGRACAO' AS TP_ORIGEM
FROM src_members)
"""


def sql_over_staged(spark: SparkSession, folder: str,
                    query: str = "SELECT cd_coop, COUNT(*) AS n_rows FROM src_members GROUP BY cd_coop") -> DataFrame:
    parquet_tables(spark, folder)("src_members").createOrReplaceTempView("src_members")
    return spark.sql(query)


SQL_OVER_STAGED_SQL = r"""
SELECT cd_coop, COUNT(*) AS n_rows FROM src_members GROUP BY cd_coop
"""


# ------------------------------------------------------------------ keys


def _raw_members(spark: SparkSession, folder: str) -> DataFrame:
    return parquet_tables(spark, folder)("src_members")


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return keys.duplicate_keys(_raw_members(spark, folder), [MEMBER_KEY])


DUPLICATE_KEYS_SQL = r"""
SELECT cd_beneficiario, CAST(count(*) AS BIGINT) AS n_rows FROM src_members
WHERE cd_beneficiario IS NOT NULL GROUP BY cd_beneficiario HAVING count(*) > 1
"""


def drop_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return keys.drop_duplicate_keys(_raw_members(spark, folder), [MEMBER_KEY])


DROP_DUPLICATE_KEYS_SQL = r"""
SELECT * FROM src_members WHERE cd_beneficiario IN (
  SELECT cd_beneficiario FROM src_members WHERE cd_beneficiario IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
"""


def fk_match(spark: SparkSession, folder: str) -> DataFrame:
    read = parquet_tables(spark, folder)
    return keys.fk_match(read("src_members"), read("src_contracts"), ["cd_contrato_venda"])


FK_MATCH_SQL = r"""
SELECT * FROM src_members m
WHERE EXISTS (SELECT 1 FROM src_contracts c WHERE c.cd_contrato_venda = m.cd_contrato_venda)
"""


def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    read = parquet_tables(spark, folder)
    return keys.fk_orphans(read("src_members"), read("src_contracts"), ["cd_contrato_venda"])


FK_ORPHANS_SQL = r"""
SELECT * FROM src_members m
WHERE NOT EXISTS (SELECT 1 FROM src_contracts c WHERE c.cd_contrato_venda = m.cd_contrato_venda)
"""


def fk_chain(spark: SparkSession, folder: str) -> DataFrame:
    """The MEMBERS spec's foreign keys, in order, against the parents' source rows as given."""
    schema = _schema(spark, folder)
    members = schema.source("MEMBERS")
    names = {c.upper(): c for c in members.columns}
    chain = []
    for fk in schema.spec("MEMBERS").foreign_keys:
        parent = schema.source(fk.parent)
        pnames = {c.upper(): c for c in parent.columns}
        ks = keys.key_set(parent, [pnames[c.upper()] for c in fk.parent_columns])
        chain.append((fk.name, [names[c.upper()] for c in fk.columns], ks))
    return keys.fk_chain(members, chain)


FK_CHAIN_SQL = r"""
WITH t AS (
  SELECT CASE
    WHEN NOT EXISTS (SELECT 1 FROM src_cooperatives c WHERE c.cd_coop = m.cd_coop) THEN 'COOPERATIVES.CD_COOP'
    WHEN NOT EXISTS (SELECT 1 FROM src_cooperatives c WHERE c.cd_coop = m.cd_coop_atend) THEN 'COOPERATIVES.CD_COOP_ATEND'
    WHEN NOT EXISTS (SELECT 1 FROM src_contracts c WHERE c.cd_contrato_venda = m.cd_contrato_venda) THEN 'CONTRACTS.CD_CONTRATO_VENDA'
    WHEN NOT EXISTS (SELECT 1 FROM src_people p WHERE p.cd_pessoa = m.cd_pessoa) THEN 'PEOPLE.CD_PESSOA'
    ELSE 'passed' END AS rule
  FROM src_members m)
SELECT r.rule, CAST(count(t.rule) AS BIGINT) AS n_rows
FROM (VALUES ('COOPERATIVES.CD_COOP'), ('COOPERATIVES.CD_COOP_ATEND'), ('CONTRACTS.CD_CONTRATO_VENDA'),
             ('PEOPLE.CD_PESSOA'), ('passed')) r(rule)
LEFT JOIN t ON t.rule = r.rule GROUP BY r.rule
"""


def top_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    read = parquet_tables(spark, folder)
    return reports.top_orphan_keys(read("src_members"), read("src_contracts"), "cd_contrato_venda")


TOP_ORPHAN_KEYS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, cd_contrato_venda) AS INTEGER) AS rank,
  cd_contrato_venda, n_rows
FROM (SELECT cd_contrato_venda, CAST(count(*) AS BIGINT) AS n_rows FROM src_members m
      WHERE cd_contrato_venda IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM src_contracts c WHERE c.cd_contrato_venda = m.cd_contrato_venda)
      GROUP BY 1)
ORDER BY n_rows DESC, cd_contrato_venda LIMIT 20
"""


def members_per_contract(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rows_and_members(_raw_members(spark, folder), "cd_contrato_venda", MEMBER_KEY)


MEMBERS_PER_CONTRACT_SQL = r"""
SELECT cd_contrato_venda, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT cd_beneficiario) AS BIGINT) AS n_members FROM src_members GROUP BY cd_contrato_venda
"""


# ------------------------------------------------------------------ validation and loads


def validate_table(spark: SparkSession, folder: str, table: str = "src_members") -> DataFrame:
    return _schema(spark, folder).validated(table)


VALIDATE_TABLE_SQL = SCHEMA_OUTCOMES_SQL + r"""
SELECT CD_BENEFICIARIO, CD_CARTEIRA, CD_COOP, CD_COOP_ATEND, CD_CONTRATO_VENDA,
  CD_PESSOA, TP_DEPENDENCIA, DT_INCLUSAO, DT_EXCLUSAO, IE_SITUACAO, DT_ATUALIZACAO, TP_ORIGEM, outcome FROM members_o
"""


def rejection_funnel(spark: SparkSession, folder: str, table: str = "src_members") -> DataFrame:
    return audit.rejection_funnel(_schema(spark, folder).validated(table))


REJECTION_FUNNEL_SQL = SCHEMA_OUTCOMES_SQL + r"""
SELECT outcome, CAST(count(*) AS BIGINT) AS n_rows FROM members_o GROUP BY outcome
"""


def audit_log(spark: SparkSession, folder: str, table: str = "src_members", run_no: int = RUN_NO) -> DataFrame:
    """Audit rows of a table's validation, written once to a migration log (no target rows)."""
    schema = _schema(spark, folder)
    contract = schema.contract(table)
    rows = audit.audit_from_outcomes(schema.validated(table), contract, run_no)
    log = ParquetTargets(spark, work_folder(spark, "audit"))
    log.append(rows, ParquetTargets.LOG)
    return log.read(ParquetTargets.LOG)


def reject_export(spark: SparkSession, folder: str, table: str = "src_members", run_no: int = RUN_NO) -> DataFrame:
    schema = _schema(spark, folder)
    contract = schema.contract(table)
    messages = rejects.reject_messages(schema.validated(table), contract.table, run_no, contract.names)
    out = work_folder(spark, "rejects")
    rejects.write_reject_messages(messages, out)
    return rejects.read_reject_messages(spark, out)


def reject_export_folder(spark: SparkSession, folder: str, run_no: int = RUN_NO) -> DataFrame:
    """Every row that a schema load refuses, as messages in one folder partitioned by table and outcome."""
    schema, _, run = _schema_load(spark, folder, run_no)
    out = work_folder(spark, "rejects")
    for table, result in run.results.items():
        rejects.write_reject_messages(
            rejects.reject_messages(result.tagged, table, run_no, schema.contract(table).names), out)
    return rejects.read_reject_messages(spark, out)


def reject_samples(spark: SparkSession, folder: str, table: str = "src_members") -> DataFrame:
    tagged = _schema(spark, folder).validated(table)
    return rejects.reject_samples(tagged, ["CD_BENEFICIARIO", "CD_CARTEIRA"])


def load_table(spark: SparkSession, folder: str, table: str = "src_contracts", run_no: int = RUN_NO) -> DataFrame:
    """Validate one table (parents: rows their own validation accepts), append, and log."""
    schema = _schema(spark, folder)
    targets = ParquetTargets(spark, work_folder(spark, "load"))
    return loads.load_table(schema, table, targets, run_no).audit


def load_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "MUNICIPALITIES")


def load_plans(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "PLANS")


def load_people(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "PEOPLE")


def load_cooperatives(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "COOPERATIVES")


def load_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "ADDRESSES")


def load_providers(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "PROVIDERS")


def load_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "CONTRACTS")


def load_members(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "MEMBERS")


# Issued member cards: key and parent key span two columns, and the dictionary does not hold the table.
MEMBER_CARDS = TableContract(
    "MEMBER_CARDS",
    (ColumnSpec("CD_BENEFICIARIO", NUMBER, 1, precision=12, scale=0), ColumnSpec("CD_CARTEIRA", TEXT, 2, length=17),
     ColumnSpec("NR_VIA", NUMBER, 3, precision=2, scale=0), ColumnSpec("DT_EMISSAO", DATE, 4),
     ColumnSpec("DT_VALIDADE", DATE, 5)),
    primary_key=("CD_CARTEIRA", "NR_VIA"),
    foreign_keys=(ForeignKey("MEMBERS", ("CD_BENEFICIARIO", "CD_CARTEIRA"), ("CD_BENEFICIARIO", "CD_CARTEIRA")),),
)


def load_member_cards(spark: SparkSession, folder: str, run_no: int = RUN_NO) -> DataFrame:
    """Load issued cards whose member and card number stand together on one member that would load."""
    schema = _schema(spark, folder)
    spec = LoadSpec("src_card_issues", MEMBER_CARDS.table, primary_key=MEMBER_CARDS.primary_key,
                    foreign_keys=MEMBER_CARDS.foreign_keys)
    others = [s for s in schema.specs if s.target_table != spec.target_table]
    schema = replace(schema, specs=[*others, spec], _contracts={spec.target_table: MEMBER_CARDS}, _keys={})
    targets = ParquetTargets(spark, work_folder(spark, "load"))
    return loads.load_table(schema, spec.target_table, targets, run_no).audit


# Orders under a contract written by hand, with rules and keys named as their owners name them.
ORDERS = TableContract(
    "ORDERS",
    (ColumnSpec("order_id", NUMBER, 1, precision=19, scale=0), ColumnSpec("cust_id", NUMBER, 2, precision=19, scale=0),
     ColumnSpec("status", TEXT, 3, length=1), ColumnSpec("priority", TEXT, 4, length=15, default_sql="'3-MEDIUM'"),
     ColumnSpec("total", NUMBER, 5, precision=15, scale=2), ColumnSpec("order_date", DATE, 6)),
    primary_key=("order_id",),
    checks=(Check("ck_date", "order_date IS NOT NULL"), Check("ck_status", "status IN ('F', 'O', 'P')"),
            Check("ck_total", "total > 0")),
    foreign_keys=(ForeignKey("CUSTOMER", ("cust_id",), ("c_custkey",), "fk_customer"),),
)


def orders_funnel(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exported orders counted by the first rule of ``ORDERS`` they break, or accepted."""
    known = keys.key_set(customers, ["c_custkey"])
    return audit.rejection_funnel(validate(orders, ORDERS, lambda _: known, distinct_keys=True))


def _schema_load(spark: SparkSession, folder: str, run_no: int = RUN_NO,
                 carry: dict | None = None, keep_rows: bool = True) -> tuple[Schema, ParquetTargets, loads.SchemaLoad]:
    schema = _schema(spark, folder)
    targets = ParquetTargets(spark, work_folder(spark, "schema-load"))
    return schema, targets, loads.load_related_tables(schema, targets, run_no, carry=carry, keep_rows=keep_rows)


def load_related_tables(spark: SparkSession, folder: str, run_no: int = RUN_NO) -> DataFrame:
    return _schema_load(spark, folder, run_no, keep_rows=False)[2].audit


def load_related_tables_bytes(spark: SparkSession, folder: str, run_no: int = RUN_NO) -> DataFrame:
    """The schema load for a target that limits text in UTF-8 bytes, where accented text may no longer fit."""
    schema = Schema.from_folder(spark, folder, TARGET_OWNER, unit="bytes")
    targets = ParquetTargets(spark, work_folder(spark, "schema-load-bytes"))
    return loads.load_related_tables(schema, targets, run_no).audit


def silent_change_report(spark: SparkSession, folder: str, run_no: int = RUN_NO) -> DataFrame:
    """Per target column of a schema load, how many loaded rows got or lost a value on the way."""
    schema = _schema(spark, folder)
    carry = {}
    for spec in schema.specs:
        wanted = {name.upper() for name in schema.contract(spec.target_table).names}
        carry[spec.target_table] = [c for c in schema.source(spec.target_table).columns if c.upper() in wanted]
    schema, _, run = _schema_load(spark, folder, run_no, carry=carry)
    parts = [reports.silent_changes(result.tagged, schema.contract(table)) for table, result in run.results.items()]
    return reduce(DataFrame.unionByName, parts)


def load_delimited_exports(spark: SparkSession, exports: str, schema: Schema, run_no: int = RUN_NO,
                           multiline: bool = False) -> DataFrame:
    """The schema load from the delimited text files in ``exports``; ``schema`` gives dictionary and specs.

    ``multiline`` says that quoted fields hold line breaks; each file is then one task.
    """
    read = schema.reading(delimited_tables(spark, exports, schema.specs, multiline))
    targets = ParquetTargets(spark, work_folder(spark, "delimited-load"))
    return loads.load_related_tables(read, targets, run_no).audit


def rejection_cascade(spark: SparkSession, folder: str, run_no: int = RUN_NO) -> DataFrame:
    schema, _, run = _schema_load(spark, folder, run_no)
    return reports.rejection_cascade(schema, run)


REJECTION_CASCADE_SQL = SCHEMA_OUTCOMES_SQL + r"""
, f AS (
  SELECT 'MUNICIPALITIES' AS t, false AS present, outcome FROM municipalities_o
  UNION ALL SELECT 'PLANS', false, outcome FROM plans_o
  UNION ALL SELECT 'PEOPLE', false, outcome FROM people_o
  UNION ALL SELECT 'COOPERATIVES', EXISTS (SELECT 1 FROM src_municipalities s WHERE s.cd_munic = o.CD_MUNIC), outcome
    FROM cooperatives_o o
  UNION ALL SELECT 'ADDRESSES', CASE outcome
      WHEN 'fk:MUNICIPALITIES.CD_MUNIC' THEN EXISTS (SELECT 1 FROM src_municipalities s WHERE s.cd_munic = o.CD_MUNIC)
      ELSE EXISTS (SELECT 1 FROM src_people s WHERE s.cd_pessoa = o.CD_PESSOA) END, outcome FROM addresses_o o
  UNION ALL SELECT 'PROVIDERS', CASE outcome
      WHEN 'fk:MUNICIPALITIES.CD_UF_CRM' THEN EXISTS (SELECT 1 FROM src_municipalities s WHERE s.sg_uf = o.CD_UF_CRM)
      WHEN 'fk:COOPERATIVES.CD_COOP' THEN EXISTS (SELECT 1 FROM src_cooperatives s WHERE s.cd_coop = o.CD_COOP)
      ELSE EXISTS (SELECT 1 FROM src_people s WHERE s.cd_pessoa = o.CD_PESSOA) END, outcome FROM providers_o o
  UNION ALL SELECT 'CONTRACTS', CASE outcome
      WHEN 'fk:COOPERATIVES.CD_COOP' THEN EXISTS (SELECT 1 FROM src_cooperatives s WHERE s.cd_coop = o.CD_COOP)
      ELSE EXISTS (SELECT 1 FROM src_plans s WHERE s.cd_plano = o.CD_PLANO) END, outcome FROM contracts_o o
  UNION ALL SELECT 'MEMBERS', CASE outcome
      WHEN 'fk:COOPERATIVES.CD_COOP' THEN EXISTS (SELECT 1 FROM src_cooperatives s WHERE s.cd_coop = o.CD_COOP)
      WHEN 'fk:COOPERATIVES.CD_COOP_ATEND' THEN EXISTS (SELECT 1 FROM src_cooperatives s WHERE s.cd_coop = o.CD_COOP_ATEND)
      WHEN 'fk:CONTRACTS.CD_CONTRATO_VENDA' THEN EXISTS (SELECT 1 FROM src_contracts s WHERE s.cd_contrato_venda = o.CD_CONTRATO_VENDA)
      ELSE EXISTS (SELECT 1 FROM src_people s WHERE s.cd_pessoa = o.CD_PESSOA) END, outcome FROM members_o o)
SELECT t AS table_name,
  CAST(count(*) FILTER (WHERE outcome LIKE 'fk:%' AND NOT present) AS BIGINT) AS n_orphan,
  CAST(count(*) FILTER (WHERE outcome LIKE 'fk:%' AND present) AS BIGINT) AS n_cascaded
FROM f GROUP BY t
"""


def reconcile_audit(spark: SparkSession, folder: str, run_no: int = RUN_NO) -> DataFrame:
    schema, targets, run = _schema_load(spark, folder, run_no, keep_rows=False)
    return reports.reconcile_audit(targets, run_no, list(run.results))


RECONCILE_AUDIT_SQL = SCHEMA_OUTCOMES_SQL + r"""
, o AS (
  SELECT 'MUNICIPALITIES' AS t, outcome FROM municipalities_o UNION ALL SELECT 'COOPERATIVES', outcome FROM cooperatives_o
  UNION ALL SELECT 'PLANS', outcome FROM plans_o UNION ALL SELECT 'PEOPLE', outcome FROM people_o
  UNION ALL SELECT 'CONTRACTS', outcome FROM contracts_o UNION ALL SELECT 'MEMBERS', outcome FROM members_o
  UNION ALL SELECT 'ADDRESSES', outcome FROM addresses_o UNION ALL SELECT 'PROVIDERS', outcome FROM providers_o)
SELECT t AS table_name, CAST(count(*) AS BIGINT) AS n_input,
  CAST(count(*) FILTER (WHERE outcome <> 'accepted') AS BIGINT) AS n_rejected,
  CAST(count(*) FILTER (WHERE outcome = 'accepted') AS BIGINT) AS n_loaded,
  CAST(count(*) FILTER (WHERE outcome = 'accepted') AS BIGINT) AS n_target, true AS balanced FROM o GROUP BY t
"""


def member_counts_by_cooperative(spark: SparkSession, folder: str, run_no: int = RUN_NO) -> DataFrame:
    _, _, run = _schema_load(spark, folder, run_no, carry={"MEMBERS": ["cd_coop"]})
    tagged = run.results["MEMBERS"].tagged
    return reports.accepted_by_group(tagged.select(F.col("src_cd_coop").alias("cd_coop"), "outcome"), "cd_coop")


MEMBER_COUNTS_BY_COOPERATIVE_SQL = SCHEMA_OUTCOMES_SQL + r"""
SELECT coop_src AS cd_coop, CAST(count(*) AS BIGINT) AS n_source,
  CAST(count(*) FILTER (WHERE outcome = 'accepted') AS BIGINT) AS n_accepted,
  CAST(count(*) FILTER (WHERE outcome <> 'accepted') AS BIGINT) AS n_rejected FROM members_o GROUP BY coop_src
"""


# ------------------------------------------------------------------ run registry and specs


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return audit.latest_run(parquet_tables(spark, folder)("run_registry"))


LATEST_RUN_SQL = r"""
SELECT CAST(max(run_no) AS BIGINT) AS latest_run FROM run_registry
"""


def spec_lint(spark: SparkSession, folder: str) -> DataFrame:
    read = parquet_tables(spark, folder)
    return specs.spec_lint(read("load_specs"), read("dict_columns"), read("dict_constraints"), TARGET_OWNER)


SPEC_LINT_SQL = r"""
WITH s AS (SELECT source_table, target_table, load_group, enabled, CAST(spec_json AS JSON) AS j FROM load_specs),
known AS (SELECT DISTINCT upper(table_name) AS t, upper(column_name) AS c FROM dict_columns WHERE owner = 'HEALTHREG'),
rules AS (SELECT DISTINCT upper(table_name) AS t, upper(constraint_name) AS n FROM dict_constraints WHERE owner = 'HEALTHREG'),
fk AS (
  SELECT source_table, target_table, load_group, f.i,
         json_extract_string(j, '$.foreign_keys[' || f.i || '].parent_table') AS parent,
         from_json(json_extract(j, '$.foreign_keys[' || f.i || '].child_columns'), '["VARCHAR"]') AS child_cols,
         from_json(json_extract(j, '$.foreign_keys[' || f.i || '].parent_columns'), '["VARCHAR"]') AS parent_cols
  FROM s, (SELECT unnest(range(0, 64)) AS i) f
  WHERE f.i < coalesce(json_array_length(j, '$.foreign_keys'), 0)
),
pk AS (
  SELECT source_table, target_table,
         unnest(CASE WHEN json_type(j, '$.primary_key') = 'ARRAY' THEN from_json(json_extract(j, '$.primary_key'), '["VARCHAR"]')
                     WHEN json_extract_string(j, '$.primary_key') IS NOT NULL THEN [json_extract_string(j, '$.primary_key')]
                     ELSE [] END) AS col
  FROM s
),
used AS (
  SELECT source_table, target_table AS tbl, col FROM pk
  UNION ALL SELECT source_table, target_table, unnest(child_cols) FROM fk
  UNION ALL SELECT source_table, parent, unnest(parent_cols) FROM fk
),
waived AS (
  SELECT source_table, target_table, unnest(coalesce(from_json(json_extract(j, '$.waived_checks'), '["VARCHAR"]'), [])) AS name
  FROM s
)
SELECT DISTINCT source_table, problem FROM (
  SELECT source_table, 'unknown_key:' || k AS problem
  FROM (SELECT source_table, unnest(json_keys(j)) AS k FROM s)
  WHERE k NOT IN ('target_table', 'delimiter', 'primary_key', 'waived_checks', 'foreign_keys')
  UNION ALL
  SELECT source_table, 'fk_length_mismatch:' || parent FROM fk WHERE len(child_cols) <> len(parent_cols)
  UNION ALL
  SELECT source_table, 'parent_not_earlier:' || parent FROM fk
  WHERE NOT EXISTS (SELECT 1 FROM s s2 WHERE s2.enabled AND upper(s2.target_table) = upper(fk.parent)
                    AND s2.load_group < fk.load_group)
  UNION ALL
  SELECT source_table, 'unknown_column:' || tbl || '.' || col FROM used
  WHERE NOT EXISTS (SELECT 1 FROM known WHERE known.t = upper(used.tbl) AND known.c = upper(used.col))
  UNION ALL
  SELECT source_table, 'unknown_check:' || name FROM waived
  WHERE NOT EXISTS (SELECT 1 FROM rules WHERE rules.t = upper(waived.target_table) AND rules.n = upper(waived.name))
)
"""


def load_order(spark: SparkSession, folder: str) -> DataFrame:
    return specs.load_order(parquet_tables(spark, folder)("load_specs"))


LOAD_ORDER_SQL = r"""
WITH RECURSIVE
s AS (SELECT target_table, CAST(spec_json AS JSON) AS j FROM load_specs WHERE enabled),
nodes AS (SELECT DISTINCT target_table AS t FROM s),
edges AS (
  SELECT DISTINCT p.t AS parent, s.target_table AS child
  FROM s, (SELECT unnest(range(0, 64)) AS i) f, nodes p
  WHERE f.i < coalesce(json_array_length(j, '$.foreign_keys'), 0)
    AND upper(json_extract_string(j, '$.foreign_keys[' || f.i || '].parent_table')) = upper(p.t)
),
reach(a, b) AS (
  SELECT parent, child FROM edges
  UNION SELECT reach.a, edges.child FROM reach JOIN edges ON edges.parent = reach.b
),
tainted AS (
  SELECT DISTINCT b AS t FROM reach WHERE a IN (SELECT a FROM reach WHERE a = b)
),
paths(t, depth) AS (
  SELECT t, 0 FROM nodes WHERE t NOT IN (SELECT t FROM tainted)
  UNION SELECT edges.child, paths.depth + 1 FROM paths JOIN edges ON edges.parent = paths.t
  WHERE edges.child NOT IN (SELECT t FROM tainted)
)
SELECT n.t AS target_table, CAST(max(p.depth) AS INTEGER) AS level
FROM nodes n LEFT JOIN paths p ON p.t = n.t GROUP BY n.t
"""


# ------------------------------------------------------------------ profiling


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(_sources(spark, folder))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS n_null, "
    + (rf"CAST(count(*) FILTER (WHERE regexp_matches({c}, '^\s*$')) AS BIGINT)" if text else "CAST(0 AS BIGINT)")
    + f" AS n_blank, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct, "
    + (f"CAST(max(length({c})) AS INTEGER)" if text else "CAST(NULL AS INTEGER)")
    + f" AS max_length FROM {t}"
    for t, cols in EXPORT_COLUMNS.items() for c, text in cols
)


def key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.key_candidates(_sources(spark, folder))


KEY_CANDIDATES_SQL = (
    "SELECT table_name, column_name FROM (" + COLUMN_PROFILE_SQL + ") WHERE n_null = 0 AND n_distinct = n_rows"
)


def exact_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.exact_repeated_rows(_sources(spark, folder))


EXACT_REPEATED_ROWS_SQL = r"""
SELECT 'src_municipalities' AS table_name, CAST((SELECT count(*) FROM src_municipalities) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_municipalities)) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM src_municipalities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_municipalities)) AS BIGINT) AS n_extra_copies UNION ALL SELECT 'src_plans' AS table_name, CAST((SELECT count(*) FROM src_plans) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_plans)) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM src_plans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_plans)) AS BIGINT) AS n_extra_copies UNION ALL SELECT 'src_people' AS table_name, CAST((SELECT count(*) FROM src_people) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_people)) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM src_people) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_people)) AS BIGINT) AS n_extra_copies UNION ALL SELECT 'src_cooperatives' AS table_name, CAST((SELECT count(*) FROM src_cooperatives) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_cooperatives)) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM src_cooperatives) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_cooperatives)) AS BIGINT) AS n_extra_copies UNION ALL SELECT 'src_addresses' AS table_name, CAST((SELECT count(*) FROM src_addresses) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_addresses)) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM src_addresses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_addresses)) AS BIGINT) AS n_extra_copies UNION ALL SELECT 'src_providers' AS table_name, CAST((SELECT count(*) FROM src_providers) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_providers)) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM src_providers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_providers)) AS BIGINT) AS n_extra_copies UNION ALL SELECT 'src_contracts' AS table_name, CAST((SELECT count(*) FROM src_contracts) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_contracts)) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM src_contracts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_contracts)) AS BIGINT) AS n_extra_copies UNION ALL SELECT 'src_members' AS table_name, CAST((SELECT count(*) FROM src_members) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_members)) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM src_members) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_members)) AS BIGINT) AS n_extra_copies
"""


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_distinct_keys(_sources(spark, folder))


def approx_text_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_text_length_quantiles(_sources(spark, folder))


def fk_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.fk_candidates(_sources(spark, folder))


FK_CANDIDATES_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS t, '{c}' AS c, {c} AS value FROM {t} WHERE {c} IS NOT NULL" for t, c in EXPORT_BIGINT_COLUMNS
) + r""")
, child AS (SELECT t, c, value, count(*) AS n FROM v GROUP BY ALL)
, parent AS (SELECT DISTINCT t AS pt, c AS pc, value FROM v)
, total AS (SELECT t, c, sum(n) AS nt FROM child GROUP BY ALL)
SELECT child.t AS child_table, child.c AS child_column, pt AS parent_table, pc AS parent_column,
       CAST(sum(n) AS DOUBLE) / any_value(nt) AS coverage
FROM child JOIN parent USING (value) JOIN total ON total.t = child.t AND total.c = child.c
WHERE child.t <> pt
GROUP BY child.t, child.c, pt, pc
HAVING any_value(nt) >= 100 AND CAST(sum(n) AS DOUBLE) / any_value(nt) >= 0.95
"""


def date_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.date_quality(_source_with_contract(_schema(spark, folder)))


# DATE columns of the targets and the export each is read from.
TARGET_DATE_COLUMNS = [
    ("MUNICIPALITIES", "DT_CRIACAO", "src_municipalities"),
    ("COOPERATIVES", "DT_FUNDACAO", "src_cooperatives"),
    ("PLANS", "DT_REGISTRO", "src_plans"),
    ("PEOPLE", "DT_NASCIMENTO", "src_people"),
    ("PROVIDERS", "DT_CREDENCIAMENTO", "src_providers"),
    ("PROVIDERS", "DT_DESCREDENCIAMENTO", "src_providers"),
    ("CONTRACTS", "DT_VENDA", "src_contracts"),
    ("CONTRACTS", "DT_CANCELAMENTO", "src_contracts"),
    ("MEMBERS", "DT_INCLUSAO", "src_members"),
    ("MEMBERS", "DT_EXCLUSAO", "src_members"),
    ("MEMBERS", "DT_ATUALIZACAO", "src_members"),
]

DATE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL OR regexp_matches({c}, '^\\s*$')) AS BIGINT) AS n_missing, "
    f"CAST(count(*) FILTER (WHERE NOT ({c} IS NULL OR regexp_matches({c}, '^\\s*$')) AND "
    f"try_strptime(regexp_extract({c}, '^\\s*(\\d{{1,2}}/\\d{{1,2}}/\\d{{4}})(\\s.*)?$', 1), '%d/%m/%Y') IS NOT NULL) AS BIGINT) AS n_parsed, "
    f"CAST(count(*) FILTER (WHERE NOT ({c} IS NULL OR regexp_matches({c}, '^\\s*$')) AND "
    f"try_strptime(regexp_extract({c}, '^\\s*(\\d{{1,2}}/\\d{{1,2}}/\\d{{4}})(\\s.*)?$', 1), '%d/%m/%Y') IS NULL) AS BIGINT) AS n_unparsed "
    f"FROM {src}"
    for t, c, src in TARGET_DATE_COLUMNS
)


def width_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.width_report(_source_with_contract(_schema(spark, folder)))


# Text columns of the targets that have a source column: (table, column, width, default, export).
TARGET_TEXT_COLUMNS = [
    ("MUNICIPALITIES", "NM_MUNIC", 60, None, "src_municipalities"),
    ("MUNICIPALITIES", "SG_UF", 2, None, "src_municipalities"),
    ("MUNICIPALITIES", "CD_IBGE", 7, None, "src_municipalities"),
    ("COOPERATIVES", "NM_COOP", 60, None, "src_cooperatives"),
    ("COOPERATIVES", "NR_BANCO", 3, '000', "src_cooperatives"),
    ("COOPERATIVES", "IE_ATIVA", 1, 'S', "src_cooperatives"),
    ("PLANS", "NM_PLANO", 60, None, "src_plans"),
    ("PLANS", "CD_ABRANGENCIA", 2, None, "src_plans"),
    ("PLANS", "SG_REDE", 3, 'BAS', "src_plans"),
    ("PLANS", "TP_CONTRATACAO", 1, None, "src_plans"),
    ("PEOPLE", "NM_PESSOA", 70, None, "src_people"),
    ("PEOPLE", "TP_PESSOA", 1, 'F', "src_people"),
    ("PEOPLE", "NR_CPF_CNPJ", 14, None, "src_people"),
    ("PEOPLE", "SG_SEXO", 1, None, "src_people"),
    ("PEOPLE", "NM_MAE", 70, None, "src_people"),
    ("PEOPLE", "DS_EMAIL", 60, None, "src_people"),
    ("ADDRESSES", "TP_ENDERECO", 1, 'R', "src_addresses"),
    ("ADDRESSES", "DS_LOGRADOURO", 80, None, "src_addresses"),
    ("ADDRESSES", "NR_NUMERO", 6, 'S/N', "src_addresses"),
    ("ADDRESSES", "DS_COMPLEMENTO", 40, None, "src_addresses"),
    ("ADDRESSES", "NM_BAIRRO", 40, None, "src_addresses"),
    ("ADDRESSES", "NR_CEP", 8, None, "src_addresses"),
    ("PROVIDERS", "CD_UF_CRM", 2, None, "src_providers"),
    ("PROVIDERS", "NR_CRM", 10, None, "src_providers"),
    ("PROVIDERS", "TP_CONSELHO", 5, None, "src_providers"),
    ("PROVIDERS", "TP_PRESTADOR", 1, 'M', "src_providers"),
    ("CONTRACTS", "NM_CONTRATANTE", 80, None, "src_contracts"),
    ("CONTRACTS", "TP_CONTRATO", 2, 'PF', "src_contracts"),
    ("MEMBERS", "CD_CARTEIRA", 17, None, "src_members"),
    ("MEMBERS", "TP_DEPENDENCIA", 1, 'T', "src_members"),
    ("MEMBERS", "IE_SITUACAO", 1, 'A', "src_members"),
]

WIDTH_RECOMMENDATION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({w} AS BIGINT) AS data_length, "
    f"CAST(max(length(v)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(v) > {w}) AS BIGINT) AS n_over "
    + (f"FROM (SELECT {c} AS v FROM {src})" if d is None else
       rf"FROM (SELECT CASE WHEN {c} IS NULL OR regexp_matches({c}, '^\s*$') THEN '{d}' ELSE {c} END AS v FROM {src})")
    for t, c, w, d, src in TARGET_TEXT_COLUMNS
)


def header_dictionary_diff(spark: SparkSession, folder: str) -> DataFrame:
    schema = _schema(spark, folder)
    named = {t: (df.columns, c) for t, (df, c) in _source_with_contract(schema).items()}
    return profiling.header_dictionary_diff(spark, named)


HEADER_DICTIONARY_DIFF_SQL = r"""
WITH specs AS (SELECT source_table, target_table FROM load_specs WHERE enabled),
src AS (SELECT s.target_table, c.column_name FROM specs s
        JOIN information_schema.columns c ON c.table_name = s.source_table),
tgt AS (SELECT s.target_table, d.column_name FROM specs s
        JOIN (SELECT DISTINCT table_name, column_name FROM dict_columns WHERE owner = 'HEALTHREG') d
          ON upper(d.table_name) = upper(s.target_table))
SELECT target_table AS table_name, column_name, 'missing_in_source' AS status FROM tgt t
WHERE NOT EXISTS (SELECT 1 FROM src x WHERE x.target_table = t.target_table AND upper(x.column_name) = upper(t.column_name))
UNION ALL
SELECT target_table AS table_name, column_name, 'extra_in_source' AS status FROM src x
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.target_table = x.target_table AND upper(x.column_name) = upper(t.column_name))
"""


def duplicate_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    schema = _schema(spark, folder)
    keyed = {}
    for s in schema.specs:
        if not s.primary_key:
            continue
        df = schema.tables(s.source_table)
        names = {c.upper(): c for c in df.columns}
        keyed[s.target_table] = (df, [names[k.upper()] for k in s.primary_key])
    return profiling.duplicate_key_profile(keyed)


# Exports whose spec declares a primary key: (target, export, key column).
KEYED_EXPORTS = [
    ("MUNICIPALITIES", "src_municipalities", "cd_munic"),
    ("PLANS", "src_plans", "cd_plano"),
    ("PEOPLE", "src_people", "cd_pessoa"),
    ("ADDRESSES", "src_addresses", "cd_end"),
    ("PROVIDERS", "src_providers", "cd_prest"),
    ("CONTRACTS", "src_contracts", "cd_contrato_venda"),
    ("MEMBERS", "src_members", "cd_beneficiario"),
]

DUPLICATE_KEY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_repeated_keys, "
    f"CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows_repeated, "
    f"CAST(count(*) FILTER (WHERE nv = 1) AS BIGINT) AS n_identical_keys, "
    f"CAST(count(*) FILTER (WHERE nv > 1) AS BIGINT) AS n_conflicting_keys "
    f"FROM (SELECT {k}, count(*) AS n, count(DISTINCT r) AS nv FROM {src} r "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)"
    for t, src, k in KEYED_EXPORTS
)


def shared_tax_documents(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.shared_tax_documents(parquet_tables(spark, folder)("src_people"))


SHARED_TAX_DOCUMENTS_SQL = r"""
SELECT document, CAST(count(DISTINCT cd_pessoa) AS BIGINT) AS n_people
FROM (SELECT regexp_replace(nr_cpf_cnpj, '[^0-9]', '', 'g') AS document, cd_pessoa FROM src_people)
WHERE document <> '' AND cd_pessoa IS NOT NULL GROUP BY document HAVING count(DISTINCT cd_pessoa) >= 2
"""


def fuzzy_person_matching(spark: SparkSession, folder: str) -> DataFrame:
    return matching.person_clusters(parquet_tables(spark, folder)("src_people"))


def merge_duplicate_people(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Give people registered under several codes one code, in all tables that name people.

    Writes people, addresses, providers and members anew to ``output`` (a new work
    folder unless given), where the job finds nothing left to replace, and returns the
    replaced codes with the number of rows that held them.
    """
    read, output = parquet_tables(spark, folder), output or work_folder(spark, "merged-people")
    replaced = stored(people.replaced_codes(read("src_people")), "replaced-codes")
    read("src_people").join(replaced, "cd_pessoa", "left_anti").write.parquet(f"{output}/src_people.parquet")
    holders = {"n_addresses": "src_addresses", "n_providers": "src_providers", "n_members": "src_members"}
    for name in holders.values():
        people.with_kept_codes(read(name), replaced).write.parquet(f"{output}/{name}.parquet")
    return people.rows_per_replaced_code(replaced, {column: read(name) for column, name in holders.items()})


MERGE_DUPLICATE_PEOPLE_SQL = r"""
WITH RECURSIVE held AS (
  SELECT DISTINCT regexp_replace(nr_cpf_cnpj, '[^0-9]', '', 'g') AS document, cd_pessoa AS code
  FROM src_people WHERE cd_pessoa IS NOT NULL AND regexp_matches(nr_cpf_cnpj, '[0-9]')),
links AS (SELECT DISTINCT a.code AS a, b.code AS b FROM held a JOIN held b USING (document) WHERE a.code <> b.code),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
kept AS (SELECT a AS cd_pessoa, min(b) AS cd_pessoa_kept FROM reached GROUP BY a HAVING min(b) < a)
SELECT cd_pessoa, cd_pessoa_kept,
  (SELECT count(*) FROM src_addresses t WHERE t.cd_pessoa = k.cd_pessoa) AS n_addresses,
  (SELECT count(*) FROM src_providers t WHERE t.cd_pessoa = k.cd_pessoa) AS n_providers,
  (SELECT count(*) FROM src_members t WHERE t.cd_pessoa = k.cd_pessoa) AS n_members
FROM kept k
"""


def masked_test_copy(spark: SparkSession, folder: str, secret: str = "trial load", output: str | None = None) -> DataFrame:
    """Copy all exports that name people for a trial load, with the people made unrecognisable.

    Keys, links and lengths stay, so a load accepts and refuses the same rows. Whoever
    knows ``secret`` can undo the masks of numbers: give your own one and keep it.
    Writes to ``output`` (a new work folder unless given) and returns the people.
    """
    read, output = parquet_tables(spark, folder), output or work_folder(spark, "masked-exports")
    for name in ("src_people", "src_addresses", "src_providers", "src_contracts", "src_members", "src_card_issues"):
        copy = people.masked(
            read(name), secret, numbers=["nr_cpf_cnpj", "cd_carteira", "nr_crm", "nr_cep"],
            texts=["nm_pessoa", "nm_mae", "ds_email", "ds_logradouro", "nm_contratante"], birthdays=["dt_nascimento"])
        copy.write.parquet(f"{output}/{name}.parquet")
    return parquet_tables(spark, output)("src_people")


def _business_columns(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All exports, issued cards included, without the columns that the export itself added."""
    read = parquet_tables(spark, folder)
    return {name: read(name).drop("export_batch", "exported_at") for name in (*SOURCES, "src_card_issues")}


def composite_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest column sets that identify nine in ten rows of an export, to declare keys in the specs."""
    return discovery.composite_keys(_business_columns(spark, folder), min_share=0.9)


def composite_fk_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Column sets whose values mostly stand together in one row of another export: likely foreign keys."""
    return discovery.composite_references(_business_columns(spark, folder), min_coverage=0.8, min_rows=100)


def functional_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of an export determine another one in 95 of 100 rows: copied data, and rows that contradict it."""
    return discovery.functional_dependencies(_business_columns(spark, folder), min_share=0.95)


def value_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The formats that the values of every text column are written in, and how often."""
    return discovery.value_formats(_business_columns(spark, folder), min_share=0.001)


# ------------------------------------------------------------------ versions


def delivery_diff(old: Schema, new: Schema) -> DataFrame:
    """Keyed rows added, removed or changed between two deliveries of the weekly exports, table by table.

    Members are versions ordered by their last change; of other rows the latest export counts.
    """
    parts = []
    for spec in old.specs:
        before, after = (schema.source(spec.target_table) for schema in (old, new))
        if not spec.primary_key or "export_batch" not in before.columns:
            continue
        key, = ({c.upper(): c for c in before.columns}[k.upper()] for k in spec.primary_key)
        changed = [legacy_timestamp(F.col("dt_atualizacao"))] if "dt_atualizacao" in before.columns else []
        found = versions.delivery_diff(before, after, key, [*changed, F.col("exported_at"), F.col("export_batch")],
                                       ignored=["export_batch", "exported_at"])
        parts.append(found.select(F.lit(spec.source_table).alias("table_name"), "*"))
    return reduce(DataFrame.union, parts)


def _member_versions_args() -> dict:
    return {"changed_at": "dt_atualizacao", "exported_at": "exported_at", "batch": "export_batch"}


def member_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_versions(_raw_members(spark, folder), [MEMBER_KEY], count_as="n_versions",
                                    **_member_versions_args())


MEMBER_LATEST_VERSION_SQL = r"""
SELECT * REPLACE (CAST(n_versions AS BIGINT) AS n_versions) FROM (SELECT * EXCLUDE (ts, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cd_beneficiario ORDER BY ts DESC NULLS LAST, exported_at DESC,
    export_batch DESC, cd_carteira DESC NULLS LAST, cd_coop DESC NULLS LAST, cd_coop_atend DESC NULLS LAST,
    cd_contrato_venda DESC NULLS LAST, cd_pessoa DESC NULLS LAST, tp_dependencia DESC NULLS LAST,
    dt_inclusao DESC NULLS LAST, dt_exclusao DESC NULLS LAST, ie_situacao DESC NULLS LAST,
    dt_atualizacao DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY cd_beneficiario) AS n_versions
  FROM (SELECT *, CASE WHEN regexp_matches(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{2}:\d{2}$') THEN try_strptime(regexp_replace(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '%d/%m/%Y %H:%M:%S') END AS ts FROM src_members WHERE cd_beneficiario IS NOT NULL)) WHERE rn = 1)
"""


def upsert_members(spark: SparkSession, folder: str) -> DataFrame:
    members = _raw_members(spark, folder)
    return versions.upsert_batches(spark, members, work_folder(spark, "members-upsert"), [MEMBER_KEY],
                                   **_member_versions_args())


UPSERT_MEMBERS_SQL = r"""
SELECT * EXCLUDE (n_versions) FROM (SELECT * EXCLUDE (ts, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cd_beneficiario ORDER BY ts DESC NULLS LAST, exported_at DESC,
    export_batch DESC, cd_carteira DESC NULLS LAST, cd_coop DESC NULLS LAST, cd_coop_atend DESC NULLS LAST,
    cd_contrato_venda DESC NULLS LAST, cd_pessoa DESC NULLS LAST, tp_dependencia DESC NULLS LAST,
    dt_inclusao DESC NULLS LAST, dt_exclusao DESC NULLS LAST, ie_situacao DESC NULLS LAST,
    dt_atualizacao DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY cd_beneficiario) AS n_versions
  FROM (SELECT *, CASE WHEN regexp_matches(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{2}:\d{2}$') THEN try_strptime(regexp_replace(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '%d/%m/%Y %H:%M:%S') END AS ts FROM src_members WHERE cd_beneficiario IS NOT NULL)) WHERE rn = 1)
"""


def late_row_report(spark: SparkSession, folder: str, lag_days: int = 7) -> DataFrame:
    return versions.late_rows(_raw_members(spark, folder), "dt_atualizacao", "exported_at", "export_batch",
                              lag_days)


LATE_ROW_REPORT_SQL = r"""
SELECT export_batch, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS n_unreadable,
  CAST(count(*) FILTER (WHERE ts < exported_at - INTERVAL 7 DAY) AS BIGINT) AS n_late,
  CAST(count(*) FILTER (WHERE ts > exported_at) AS BIGINT) AS n_future
FROM (SELECT export_batch, exported_at, CASE WHEN regexp_matches(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{2}:\d{2}$') THEN try_strptime(regexp_replace(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '%d/%m/%Y %H:%M:%S') END AS ts FROM src_members) GROUP BY export_batch
"""


__all__ = [n for n, v in dict(globals()).items()
           if callable(v) and not n.startswith("_") and getattr(v, "__module__", "") == __name__]
