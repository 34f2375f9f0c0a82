"""Reference SQL (DuckDB dialect) stating what each query returns, over views named after the
source tables. Tests run these statements and compare their rows with the Spark jobs.

The text parsers are spelled out once as SQL fragments so every statement applies the same
rules as the Spark column functions they check.
"""

from __future__ import annotations

NUMBER = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR regexp_matches({x}, '^\\s*$'))"


def _nullif_blank(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^\\s*$') THEN NULL ELSE {x} END)"


def _dots_but_last(s: str) -> str:
    last = f"(length({s}) - strpos(reverse({s}), '.') + 1)"
    return (f"(CASE WHEN strpos({s}, '.') = 0 THEN {s} ELSE replace(substr({s}, 1, {last} - 1), '.', '') "
            f"|| substr({s}, {last}) END)")


def _decimal(x: str, dtype: str = "DECIMAL(22,4)", tokens=("-", "NaN")) -> str:
    t = f"trim({_nullif_blank(x)})"
    if tokens:
        quoted = ", ".join(f"'{v}'" for v in tokens)
        t = f"(CASE WHEN {t} IN ({quoted}) THEN NULL ELSE {t} END)"
    plain = _dots_but_last(f"replace({t}, ',', '.')")
    return f"(CASE WHEN regexp_matches({plain}, {NUMBER}) THEN TRY_CAST({plain} AS {dtype}) END)"


def _amount(x: str) -> str:
    return f"COALESCE({_decimal(x)}, CAST(0 AS DECIMAL(22,4)))"


def _dmy(x: str) -> str:
    t = _nullif_blank(x)
    return (f"(CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END)")


def _dmy_bad(x: str) -> str:
    return f"({_nullif_blank(x)} IS NOT NULL AND {_dmy(x)} IS NULL)"


def _ymd(x: str) -> str:
    t = f"trim({x})"
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]{{8}}$') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END)"


def _quantity_ok(x: str) -> str:
    t = f"trim({x})"
    p = f"replace({t}, ',', '.')"
    return (f"({x} IS NULL OR regexp_matches({x}, '^\\s*$') OR {t} = '-' OR "
            f"(regexp_matches({p}, {NUMBER}) AND NOT regexp_matches({p}, '\\..*\\.')))")


def _quantity(x: str) -> str:
    t = f"trim({x})"
    p = f"replace({t}, ',', '.')"
    return (f"(CASE WHEN {x} IS NULL OR regexp_matches({x}, '^\\s*$') OR {t} = '-' THEN CAST(0 AS BIGINT) "
            f"ELSE CAST(round_even(CAST({p} AS DECIMAL(38,10)), 0) AS BIGINT) END)")


def _ratio(a: str, b: str) -> str:
    a, b = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    return f"(CASE WHEN {b} <> 0 THEN 100.0 * {a} / {b} WHEN {a} = 0 THEN 0.0 ELSE -1.0 END)"


def _match_key(x: str) -> str:
    return f"trim(lower(strip_accents({x})))"


def _label(x: str) -> str:
    return f"regexp_replace(trim(upper(strip_accents({x}))), ' {{2,}}', ' ', 'g')"


def _coerce_count(x: str) -> str:
    t = f"trim({x})"
    return f"COALESCE(CASE WHEN regexp_matches({t}, {NUMBER}) THEN CAST(trunc(CAST({t} AS DOUBLE)) AS BIGINT) END, 0)"


AMOUNT_COLUMNS = {
    "vl_estimado": "valor_total_contratovalor_estimado_para_contratacao_r",
    "vl_empenhado": "valor_total_empenhado_r",
    "vl_executado": "valor_total_liquidado_r",
    "vl_pago": "valor_total_pago_r",
}

CONTRACT_SUMMARY_SQL = f"""
WITH lines AS (
  SELECT contratacao, {_nullif_blank('unidade')} AS orgao, {_nullif_blank('fornecedor')} AS fornecedor,
         {', '.join(f"{_amount(src)} AS {dst}" for dst, src in AMOUNT_COLUMNS.items())}
  FROM contratos),
totals AS (
  SELECT contratacao, count(*) AS count_contratacao,
         {', '.join(f"CAST(sum({d}) AS DECIMAL(22,4)) AS {d}_soma" for d in AMOUNT_COLUMNS)}
  FROM lines GROUP BY contratacao),
ag AS (SELECT contratacao, orgao, count(*) AS count_orgao FROM lines WHERE orgao IS NOT NULL GROUP BY 1, 2),
su AS (SELECT contratacao, fornecedor, count(*) AS count_fornecedor FROM lines WHERE fornecedor IS NOT NULL GROUP BY 1, 2)
SELECT t.contratacao, ag.orgao, su.fornecedor, t.count_contratacao,
       CAST(COALESCE(ag.count_orgao, 0) AS BIGINT) AS count_orgao,
       CAST(COALESCE(su.count_fornecedor, 0) AS BIGINT) AS count_fornecedor,
       vl_estimado_soma, vl_empenhado_soma, vl_executado_soma, vl_pago_soma,
       {_ratio('vl_pago_soma', 'vl_executado_soma')} AS perc_vl_pago_vl_executado,
       {_ratio('vl_executado_soma', 'vl_empenhado_soma')} AS perc_vl_executado_vl_empenhado,
       {_ratio('vl_empenhado_soma', 'vl_estimado_soma')} AS perc_vl_empenhado_vl_estimado,
       {_ratio('vl_pago_soma', 'vl_estimado_soma')} AS perc_vl_pago_vl_estimado
FROM totals t LEFT JOIN ag USING (contratacao) LEFT JOIN su USING (contratacao)
"""

_DATES = ("data_contratacao", "data_inicio_vigencia", "data_fim_vigencia")

CLEAN_CONTRACTS_SQL = f"""
SELECT id, contratacao, {_nullif_blank('status_contratacao')} AS status, {_dmy('data_contratacao')} AS dt_contratacao,
       {_nullif_blank('unidade')} AS orgao, {_nullif_blank('processo')} AS processo, {_nullif_blank('objeto')} AS objeto,
       {_nullif_blank('tipo_de_aquisicao')} AS tipo_aquisicao,
       {_nullif_blank('criterio_de_julgamento')} AS criterio_julgamento,
       {_dmy('data_inicio_vigencia')} AS dt_inicio, {_dmy('data_fim_vigencia')} AS dt_fim,
       {_nullif_blank('fornecedor')} AS fornecedor, {_nullif_blank('cpfcnpj')} AS cpf_cnpj,
       {', '.join(f"{_amount(src)} AS {dst}" for dst, src in AMOUNT_COLUMNS.items())},
       dt_extracao
FROM contratos
WHERE NOT ({' OR '.join(_dmy_bad(d) for d in _DATES)})
"""

CLEAN_CONTRACT_ITEMS_SQL = f"""
SELECT id, contratacao, {_nullif_blank('id_item')} AS id_item, {_nullif_blank('item')} AS item,
       {_quantity('qtde_original')} AS qtd, {_amount('vl_unitoriginal')} AS vl_unit,
       {_quantity('total_aditivadasuprimida')} AS qtd_aditiv_supr,
       {_amount('vl_unitaditivadosuprimido')} AS vl_unit_aditiv_supr, dt_extracao
FROM itens_contratos
WHERE {_quantity_ok('qtde_original')} AND {_quantity_ok('total_aditivadasuprimida')}
"""

ITEMS_PER_CONTRACT_SQL = """
WITH pairs AS (
  SELECT c.id AS contract_id, i.id AS item_line_id, c.contratacao, i.id_item
  FROM contratos c JOIN itens_contratos i ON c.contratacao = i.contratacao)
SELECT contract_id, item_line_id, contratacao, id_item,
       count(*) OVER (PARTITION BY contratacao, id_item) AS itens_por_contrato,
       concat_ws('-', contratacao, id_item) AS contrato_iditem
FROM pairs
"""

_RULES = f"""
rules AS (
  SELECT id AS rule_id, ordem, tp_item, {_match_key('termo')} AS key FROM regras_classificacao
  WHERE cod_autorizacao IS NOT NULL AND NOT {_blank('termo')})"""

CLASSIFY_ITEMS_SQL = f"""
WITH {_RULES},
hits AS (
  SELECT i.id, arg_min(r.tp_item, (r.ordem, r.rule_id)) AS tp_item
  FROM itens_contratos i JOIN rules r ON contains({_match_key('i.item')}, r.key)
  GROUP BY i.id)
SELECT i.id, i.contratacao, i.id_item, CAST(h.tp_item AS INTEGER) AS tp_item
FROM itens_contratos i LEFT JOIN hits h USING (id)
"""

ITEMS_TO_CLASSIFY_SQL = f"""
WITH {_RULES},
texts AS (SELECT item, count(*) AS lines FROM itens_contratos WHERE NOT {_blank('item')} GROUP BY item)
SELECT item, lines FROM texts t
WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE contains({_match_key('t.item')}, r.key))
"""

SUPPLIER_DIMENSION_SQL = f"""
SELECT regexp_replace(cpfcnpj, '[^0-9]', '', 'g') AS cpf_cnpj, min(fornecedor) AS fornecedor,
       count(DISTINCT fornecedor) AS names
FROM contratos
WHERE cpfcnpj IS NOT NULL AND regexp_replace(cpfcnpj, '[^0-9]', '', 'g') <> '' AND NOT {_blank('fornecedor')}
GROUP BY 1
"""

CONTRACT_QUALITY_CHECKS_SQL = f"""
WITH c AS (
  SELECT id, contratacao,
    list_filter([
      CASE WHEN {' OR '.join(_dmy_bad(d) for d in _DATES)} THEN 'bad_date' END,
      CASE WHEN {_blank('data_contratacao')} THEN 'missing_date' END,
      CASE WHEN {_dmy('data_inicio_vigencia')} IS NOT NULL AND {_dmy('data_fim_vigencia')} IS NOT NULL
                AND {_dmy('data_fim_vigencia')} < {_dmy('data_inicio_vigencia')} THEN 'end_before_start' END,
      CASE WHEN {_amount('valor_total_pago_r')} > {_amount('valor_total_liquidado_r')} THEN 'paid_over_executed' END,
      CASE WHEN {_amount('valor_total_liquidado_r')} > {_amount('valor_total_empenhado_r')} THEN 'executed_over_committed' END,
      CASE WHEN {_blank('fornecedor')} THEN 'missing_supplier' END], lambda x: x IS NOT NULL) AS failed
  FROM contratos)
SELECT id, contratacao, failed FROM c WHERE len(failed) > 0
"""

DUPLICATE_CONTRACT_LINES_SQL = """
SELECT min(id) AS first_id, count(*) AS copies, list_sort(list(id)) AS ids
FROM contratos
GROUP BY contratacao, status_contratacao, data_contratacao, unidade, processo, objeto, tipo_de_aquisicao,
         criterio_de_julgamento, data_inicio_vigencia, data_fim_vigencia, fornecedor, cpfcnpj,
         valor_total_contratovalor_estimado_para_contratacao_r, valor_total_empenhado_r,
         valor_total_liquidado_r, valor_total_pago_r
HAVING count(*) >= 2
"""

TOP_SUPPLIERS_PER_AGENCY_SQL = f"""
WITH p AS (
  SELECT upper(trim(unidade)) AS orgao, upper(trim(fornecedor)) AS fornecedor,
         CAST(sum({_amount('valor_total_pago_r')}) AS DECIMAL(22,4)) AS vl_pago, count(*) AS lines
  FROM contratos WHERE NOT {_blank('unidade')} AND NOT {_blank('fornecedor')} GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY orgao ORDER BY vl_pago DESC, fornecedor ASC) AS INTEGER) AS rank FROM p)
SELECT orgao, rank, fornecedor, vl_pago, lines FROM r WHERE rank <= 10
"""

AGENCY_MONTHLY_SPEND_SQL = f"""
SELECT upper(trim(unidade)) AS orgao, CAST(date_trunc('month', {_dmy('data_contratacao')}) AS DATE) AS month,
       count(*) AS lines, count(DISTINCT contratacao) AS contracts,
       CAST(sum({_amount('valor_total_empenhado_r')}) AS DECIMAL(22,4)) AS vl_empenhado,
       CAST(sum({_amount('valor_total_liquidado_r')}) AS DECIMAL(22,4)) AS vl_executado,
       CAST(sum({_amount('valor_total_pago_r')}) AS DECIMAL(22,4)) AS vl_pago
FROM contratos
WHERE {_dmy('data_contratacao')} IS NOT NULL AND NOT {_blank('unidade')}
GROUP BY 1, 2
"""

ITEM_UNIT_PRICE_STATS_SQL = f"""
WITH p AS (SELECT id_item, contratacao, CAST({_decimal('vl_unitoriginal')} AS DOUBLE) AS p FROM itens_contratos)
SELECT id_item, count(*) AS lines, count(DISTINCT contratacao) AS contracts, min(p) AS min_price,
       max(p) AS max_price, avg(p) AS mean_price, stddev_pop(p) AS stddev_price
FROM p WHERE p IS NOT NULL AND p <> 0 GROUP BY id_item
"""

ITEM_LINES_STREAM_SQL = """
SELECT contratacao, count(*) AS lines, count(DISTINCT id_item) AS items FROM itens_contratos GROUP BY contratacao
"""

PROCUREMENT_CHANGE_CHECK_SQL = """
SELECT 'contratos' AS table_name, count(*) AS row_count, max(dt_extracao) AS max_extracao, true AS row_count_changed
FROM contratos
UNION ALL
SELECT 'itens_contratos', count(*), max(dt_extracao), true FROM itens_contratos
"""

# ---------------------------------------------------------------- health

_CLIENTELE = ("CASE co_clientela WHEN '01' THEN 'Atendimento de Demanda Espontânea' "
              "WHEN '02' THEN 'Atendimento de Demanda Referenciada' "
              "WHEN '03' THEN 'Atendimento de Demanda Espontânea e Referenciada' ELSE 'Não Informado' END")
_SHIFTS = ("CASE co_turno_atendimento WHEN 1 THEN 'Atendimento Somente Pela Manhã' "
           "WHEN 2 THEN 'Atendimento Somente a Tarde' WHEN 3 THEN 'Atendimento nos Turnos da Manhã e a Tarde' "
           "WHEN 4 THEN 'Atendimento nos Turnos da Manhã, Tarde e Noite' "
           "WHEN 5 THEN 'Atendimento com Turnos Intermitentes' "
           "WHEN 6 THEN 'Atendimento Contínuo de 24 Horas/Dia (Plantão: Inclui Sábados, Domingos e Feriados)' "
           "WHEN 7 THEN 'Atendimento Somente a Noite' ELSE 'Não Informado' END")


def _dim(name: str) -> str:
    return f"(SELECT DISTINCT codigo, codigo_tipo, descricao FROM dominios_cnes WHERE tabela = '{name}')"


def _present(x: str) -> str:
    return f"CASE WHEN {_blank(x)} THEN NULL ELSE {x} END"


HEALTH_FACILITIES_SQL = f"""
SELECT e.co_unidade, e.competencia, e.co_cnes,
       NULLIF(concat_ws(' ', {_present('e.nu_cnpj_mantenedora')}, {_present('e.nu_cpf')}, {_present('e.nu_cnpj')}), '') AS cnpj_cpf,
       e.no_razao_social, e.no_fantasia,
       replace(COALESCE(e.no_logradouro, '') || ', ' || COALESCE(e.nu_endereco, '') || ' - ' || COALESCE(e.no_bairro, '')
               || ', ' || COALESCE(m.descricao, '') || ' - RJ, ' || COALESCE(e.co_cep, ''), ', S/N -', ' -') AS endereco,
       e.co_municipio_gestor, m.descricao AS nm_municipio,
       {_CLIENTELE} AS ds_clientela, {_SHIFTS} AS ds_turno_atendimento,
       upper(t.descricao) AS ds_tipo_unidade, upper(n.descricao) AS ds_natureza_jur, upper(a.descricao) AS ds_atividade_principal
FROM estabelecimentos e
LEFT JOIN {_dim('municipios')} m ON m.codigo = e.co_municipio_gestor
LEFT JOIN {_dim('tbTipoUnidade')} t ON t.codigo = e.co_tipo_unidade
LEFT JOIN {_dim('tbNaturezaJuridica')} n ON n.codigo = e.co_natureza_jur
LEFT JOIN {_dim('tbAtividade')} a ON a.codigo = e.co_atividade_principal
WHERE e.co_estado_gestor = 33
"""

FACILITY_BEDS_SQL = f"""
SELECT b.co_unidade, b.competencia, b.co_leito, d.descricao AS ds_leito, b.co_tipo_leito, d.codigo_tipo AS tp_leito,
       CASE d.codigo_tipo WHEN 1 THEN 'CIRURGICO' WHEN 2 THEN 'CLINICO' WHEN 3 THEN 'COMPLEMENTAR'
            WHEN 4 THEN 'OBSTETRICOS' WHEN 5 THEN 'PEDIATRICOS' WHEN 6 THEN 'OUTRAS ESPECIALIDADES'
            WHEN 7 THEN 'HOSPITAL DIA' END AS ds_tipo_leito,
       b.qt_exist, b.qt_sus
FROM leitos_estab b LEFT JOIN {_dim('tbLeito')} d ON d.codigo = b.co_leito
"""

FACILITY_EQUIPMENT_SQL = f"""
SELECT q.co_unidade, q.competencia, q.co_equipamento, e.descricao AS ds_equipamento, q.co_tipo_equipamento,
       t.descricao AS ds_tipo_equipamento, q.qt_existente, q.qt_uso, q.tp_sus
FROM equipamentos_estab q
LEFT JOIN {_dim('tbEquipamento')} e ON e.codigo = q.co_equipamento AND e.codigo_tipo = q.co_tipo_equipamento
LEFT JOIN {_dim('tbTipoEquipamento')} t ON t.codigo = q.co_tipo_equipamento
"""

FACILITY_PUBLIC_FLAG_SQL = """
WITH pub AS (
  SELECT co_unidade, competencia FROM leitos_estab WHERE qt_sus IS NOT NULL AND qt_sus <> 0
  UNION SELECT co_unidade, competencia FROM equipamentos_estab WHERE upper(tp_sus) = 'S'),
k AS (SELECT DISTINCT co_unidade, competencia FROM estabelecimentos)
SELECT k.co_unidade, k.competencia,
       CASE WHEN EXISTS (SELECT 1 FROM pub p WHERE p.co_unidade = k.co_unidade AND p.competencia = k.competencia)
            THEN 'Sim' ELSE 'Não' END AS tp_sus
FROM k
"""

SELECT_SNAPSHOTS_SQL = """
WITH params AS (SELECT DATE '2021-12-15' AS d),
kept AS (
  SELECT strftime(date_trunc('month', d) - to_months(k), '%Y%m') AS p
  FROM params, (SELECT unnest([1, 2, 3, 4, 5, 6, 12, 18, 24, 30]) AS k)
  UNION SELECT CAST(year(d) - y AS VARCHAR) || '12' FROM params, (SELECT unnest([1, 2, 3]) AS y))
SELECT competencia, count(DISTINCT co_unidade) AS facilities
FROM estabelecimentos
WHERE competencia IN (SELECT p FROM kept) AND competencia <> (SELECT strftime(d, '%Y%m') FROM params)
GROUP BY competencia
"""


def _coord(x: str) -> str:
    p = f"replace(trim({x}), ',', '.')"
    return f"(CASE WHEN regexp_matches({p}, {NUMBER}) THEN TRY_CAST({p} AS DOUBLE) END)"


FACILITY_LAST_KNOWN_LOCATION_SQL = f"""
WITH c AS (SELECT co_unidade, competencia, {_coord('nu_latitude')} AS latitude, {_coord('nu_longitude')} AS longitude
           FROM estabelecimentos),
v AS (SELECT * FROM c WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT co_unidade, arg_max(competencia, competencia) AS competencia,
       arg_max(latitude, (competencia, latitude, longitude)) AS latitude,
       arg_max(longitude, (competencia, latitude, longitude)) AS longitude
FROM v GROUP BY co_unidade
"""

FACILITY_PRESENCE_CHANGES_SQL = """
WITH pr AS (SELECT DISTINCT co_unidade, competencia FROM estabelecimentos),
pe AS (SELECT competencia, lag(competencia) OVER (ORDER BY competencia) AS prev
       FROM (SELECT DISTINCT competencia FROM estabelecimentos))
SELECT p.co_unidade, p.competencia, 'appeared' AS change
FROM pr p JOIN pe ON pe.competencia = p.competencia
WHERE pe.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pr q WHERE q.co_unidade = p.co_unidade AND q.competencia = pe.prev)
UNION ALL
SELECT p.co_unidade, pe.competencia, 'disappeared'
FROM pr p JOIN pe ON pe.prev = p.competencia
WHERE NOT EXISTS (SELECT 1 FROM pr q WHERE q.co_unidade = p.co_unidade AND q.competencia = pe.competencia)
"""

BEDS_BY_CITY_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM leitos_estab),
e AS (SELECT DISTINCT co_unidade, competencia, co_municipio_gestor FROM estabelecimentos WHERE co_estado_gestor = 33),
j AS (SELECT b.*, e.co_municipio_gestor FROM b JOIN e USING (co_unidade, competencia))
SELECT j.competencia, j.co_municipio_gestor, m.descricao AS nm_municipio, CAST(sum(qt_exist) AS BIGINT) AS qt_exist,
       CAST(sum(COALESCE(qt_sus, 0)) AS BIGINT) AS qt_sus, count(DISTINCT co_unidade) AS facilities
FROM j LEFT JOIN {_dim('municipios')} m ON m.codigo = j.co_municipio_gestor
GROUP BY 1, 2, 3
"""

FACILITY_COUNTS_BY_TYPE_SQL = f"""
SELECT e.competencia, e.co_tipo_unidade, t.descricao AS ds_tipo_unidade, count(DISTINCT e.co_unidade) AS facilities
FROM estabelecimentos e LEFT JOIN {_dim('tbTipoUnidade')} t ON t.codigo = e.co_tipo_unidade
WHERE e.co_estado_gestor = 33
GROUP BY 1, 2, 3
"""

NUMBER_FACILITY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY competencia, co_unidade) - 1 AS BIGINT) AS id, co_unidade, competencia
FROM estabelecimentos
"""

# ---------------------------------------------------------------- fuel

_REGISTER = [("num_cnpj", 14), ("nom_razao_social", 155), ("nom_fantasia", 155), ("num_registro_posto", 20),
             ("dsc_endereco", 150), ("dsc_numero", 20), ("dsc_complemento", 500), ("nom_bairro", 72),
             ("nom_municipio", 72), ("nom_estado", 72), ("sig_uf", 2), ("num_cep", 8), ("num_despacho", 20),
             ("dat_publicacao", 8), ("dsc_situacao", 100), ("nom_bandeira", 155)]


def _cut(line: str) -> str:
    cols, pos = [], 1
    for name, width in _REGISTER:
        padded = f"(CASE WHEN length({line}) < 1523 THEN rpad({line}, 1523, ' ') ELSE {line} END)"
        cols.append(f"NULLIF(trim(substr({padded}, {pos}, {width})), '') AS {name}")
        pos += width
    return ", ".join(cols)


PARSE_STATION_REGISTER_SQL = f"""
SELECT arquivo, {_cut("linha")} FROM postos_cadastro
"""

_CUT_CTE = f"cut AS (SELECT arquivo, linha, {_cut('linha')} FROM postos_cadastro)"

CURRENT_STATION_REGISTER_SQL = f"""
WITH {_CUT_CTE},
rj AS (SELECT * FROM cut WHERE sig_uf = 'RJ'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY num_cnpj ORDER BY arquivo DESC, linha ASC) AS r FROM rj)
SELECT num_cnpj, arquivo, nom_razao_social, nom_fantasia, nom_municipio, sig_uf, dsc_situacao, nom_bandeira,
       {_ymd('dat_publicacao')} AS dat_publicacao
FROM ranked WHERE r = 1
"""

_PRICE = _decimal("val_coleta", "DECIMAL(12,3)", ("N/D",))
_TYPED_PRICES = f"""typed AS (
  SELECT DISTINCT seq_preco_posto, num_cnpj, nom_tipo_operacao, nom_tipo_modalidade, {_ymd('dat_coleta')} AS dat_coleta,
         nom_produto, {_PRICE} AS val_coleta, nom_fornecedor, arquivo
  FROM precos_postos)"""
_KNOWN = (f"known AS (SELECT DISTINCT num_cnpj FROM (SELECT {_cut('linha')} FROM postos_cadastro) "
          "WHERE sig_uf = 'RJ' AND num_cnpj IS NOT NULL)")

STATION_PRICES_SQL = f"""
WITH {_TYPED_PRICES}, {_KNOWN}
SELECT * FROM typed WHERE num_cnpj IN (SELECT num_cnpj FROM known)
"""

WEEKLY_CITY_PRICE_SURVEY_SQL = f"""
WITH {_TYPED_PRICES}, {_KNOWN}, {_CUT_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY num_cnpj ORDER BY arquivo DESC, linha ASC) AS r
           FROM cut WHERE sig_uf = 'RJ'),
city AS (SELECT num_cnpj, nom_municipio AS municipio FROM ranked WHERE r = 1),
s AS (
  SELECT CAST(date_trunc('week', t.dat_coleta) AS DATE) AS data_inicial, c.municipio, {_label('t.nom_produto')} AS produto,
         t.num_cnpj, CAST(t.val_coleta AS DOUBLE) AS p
  FROM typed t JOIN known k ON k.num_cnpj = t.num_cnpj JOIN city c ON c.num_cnpj = t.num_cnpj
  WHERE upper(t.nom_tipo_operacao) = 'VENDA' AND t.dat_coleta IS NOT NULL AND t.val_coleta > 0)
SELECT data_inicial, CAST(data_inicial + INTERVAL 6 DAY AS DATE) AS data_final, municipio, produto,
       count(DISTINCT num_cnpj) AS numero_de_postos_pesquisados, avg(p) AS preco_medio_revenda,
       stddev_samp(p) AS desvio_padrao_revenda, min(p) AS preco_minimo_revenda, max(p) AS preco_maximo_revenda,
       stddev_samp(p) / avg(p) AS coef_de_variacao_revenda
FROM s GROUP BY 1, 3, 4
"""

_SALES = f"""sales AS (
  SELECT seq_preco_posto, num_cnpj, {_label('nom_produto')} AS produto, dat_coleta, val_coleta
  FROM typed WHERE dat_coleta IS NOT NULL AND val_coleta > 0)"""

LATEST_PRICE_PER_STATION_SQL = f"""
WITH {_TYPED_PRICES}, {_SALES}
SELECT num_cnpj, produto, arg_max(dat_coleta, (dat_coleta, seq_preco_posto)) AS dat_coleta,
       arg_max(val_coleta, (dat_coleta, seq_preco_posto)) AS val_coleta, max_by(seq_preco_posto, (dat_coleta, seq_preco_posto)) AS seq_preco_posto
FROM sales GROUP BY 1, 2
"""

PRICE_CHANGES_SQL = f"""
WITH {_TYPED_PRICES}, {_SALES},
l AS (SELECT *, lag(val_coleta) OVER (PARTITION BY num_cnpj, produto ORDER BY dat_coleta, seq_preco_posto) AS prev_val FROM sales)
SELECT seq_preco_posto, num_cnpj, produto, dat_coleta, val_coleta, prev_val,
       CAST(val_coleta - prev_val AS DECIMAL(13,3)) AS change
FROM l
"""

PRICES_AFTER_MARK_SQL = f"""
SELECT DISTINCT seq_preco_posto, num_cnpj, nom_produto, {_ymd('dat_coleta')} AS dat_coleta, val_coleta, arquivo
FROM precos_postos WHERE {_ymd('dat_coleta')} > DATE '2023-06-30'
"""

PRICE_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM precos_postos"

# ---------------------------------------------------------------- crime

CRIME_MATRIX_SQL = f"""
WITH f AS (SELECT cisp, typefield, typefield_tirmestre_ano AS trimestre, {_coerce_count('delito')} AS n FROM delitos),
g AS (SELECT DISTINCT delito_simples, delito_agregado FROM grupos_delito),
j AS (SELECT g.delito_agregado, f.cisp, f.trimestre, f.n FROM f JOIN g ON g.delito_simples = f.typefield),
cells AS (SELECT DISTINCT delito_agregado, cisp FROM j),
q AS (SELECT DISTINCT typefield_tirmestre_ano AS trimestre FROM delitos),
s AS (SELECT delito_agregado, cisp, trimestre, sum(n) AS total FROM j GROUP BY 1, 2, 3)
SELECT c.delito_agregado, c.cisp, q.trimestre, CAST(COALESCE(s.total, 0) AS BIGINT) AS total
FROM cells c CROSS JOIN q LEFT JOIN s USING (delito_agregado, cisp, trimestre)
"""

OFFENCE_QUARTER_TOTALS_SQL = f"""
SELECT typefield, typefield_tirmestre_ano AS trimestre, CAST(sum({_coerce_count('delito')}) AS BIGINT) AS total,
       count(*) AS fact_rows, count(DISTINCT cisp) AS districts
FROM delitos GROUP BY 1, 2
"""

# ---------------------------------------------------------------- surveys

_ANSWERS = [f"resp_{i:02d}" for i in range(1, 9)]

SURVEY_INGEST_SQL = f"""
SELECT objectid, globalid, tp_form, cod_estab, respondente,
       CAST(date_trunc('second', epoch_ms(data_resp)) - INTERVAL 3 HOUR AS TIMESTAMP) AS data_resp, x, y, {', '.join(_ANSWERS)}
FROM (SELECT DISTINCT * FROM respostas_pesquisa)
"""

_LONG = "long AS (" + " UNION ALL ".join(
    f"SELECT globalid, data_resp, '{q}' AS question, {i} AS position, {q} AS answer FROM (SELECT DISTINCT * FROM respostas_pesquisa)"
    for i, q in enumerate(_ANSWERS, start=1)) + ")"

SURVEY_ANSWERS_LONG_SQL = f"WITH {_LONG} SELECT globalid, data_resp, question, CAST(position AS INTEGER) AS position, answer FROM long"

_CODE = ("CASE WHEN contains(lower(answer), 'nao') THEN 0 WHEN contains(lower(answer), 'sim') THEN 1 "
         "WHEN regexp_matches(trim(answer), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(answer) AS BIGINT) END")

SURVEY_ANSWER_CODES_SQL = f"""
WITH {_LONG}
SELECT globalid, data_resp, question, answer, CAST({_CODE} AS BIGINT) AS code, ({_CODE}) IS NULL AS unreadable
FROM long WHERE NOT {_blank('answer')}
"""


def _negative(x: str) -> str:
    p = f"replace(trim({x}), ',', '.')"
    return f"CAST(COALESCE(regexp_matches({p}, {NUMBER}) AND TRY_CAST({p} AS DOUBLE) < 0, false) AS INTEGER)"


SURVEY_REJECTIONS_SQL = f"""
SELECT objectid, globalid, data_resp, ({' + '.join(_negative(q) for q in _ANSWERS)}) > 0 AS rejected,
       CAST({' + '.join(_negative(q) for q in _ANSWERS)} AS INTEGER) AS negative_answers
FROM (SELECT DISTINCT * FROM respostas_pesquisa)
"""

SURVEY_FACILITY_RESPONSES_SQL = """
WITH latest AS (
  SELECT co_unidade, no_fantasia, co_municipio_gestor FROM (
    SELECT *, row_number() OVER (PARTITION BY co_unidade ORDER BY competencia DESC) AS r FROM estabelecimentos)
  WHERE r = 1)
SELECT r.objectid, r.globalid, r.data_resp, r.cod_estab, l.no_fantasia, l.co_municipio_gestor
FROM (SELECT DISTINCT * FROM respostas_pesquisa) r LEFT JOIN latest l ON l.co_unidade = r.cod_estab
WHERE r.tp_form = 'cnes'
"""


# ---------------------------------------------------------------- markets, network and values

_BRANDS = f"""{_CUT_CTE},
weekly AS (
  SELECT num_cnpj, arquivo, arg_min(struct_pack(a := nom_razao_social, b := nom_fantasia, c := nom_municipio,
         d := dsc_situacao, brand := nom_bandeira), linha) AS now
  FROM cut WHERE sig_uf = 'RJ' AND num_cnpj IS NOT NULL GROUP BY 1, 2),
steps AS (SELECT *, lag(now) OVER (PARTITION BY num_cnpj ORDER BY arquivo) AS before FROM weekly),
versions AS (
  SELECT num_cnpj, now.brand AS nom_bandeira, {_ymd("regexp_extract(arquivo, '([0-9]{8})[.]txt$', 1)")} AS valid_from
  FROM steps WHERE before IS NULL OR now IS DISTINCT FROM before)"""

PRICES_BY_BRAND_SQL = f"""
WITH {_TYPED_PRICES}, {_BRANDS},
credited AS (
  SELECT t.*, {_label('t.nom_produto')} AS produto, v.nom_bandeira, row_number() OVER (PARTITION BY t.seq_preco_posto ORDER BY
         v.valid_from > t.dat_coleta, CASE WHEN v.valid_from <= t.dat_coleta THEN v.valid_from END DESC, v.valid_from) AS r
  FROM typed t JOIN versions v ON v.num_cnpj = t.num_cnpj
  WHERE upper(t.nom_tipo_operacao) = 'VENDA' AND t.dat_coleta IS NOT NULL AND t.val_coleta > 0)
SELECT CAST(date_trunc('month', dat_coleta) AS DATE) AS mes, nom_bandeira, produto, count(*) AS records,
       count(DISTINCT num_cnpj) AS stations, avg(CAST(val_coleta AS DOUBLE)) AS preco_medio,
       min(val_coleta) AS preco_minimo, max(val_coleta) AS preco_maximo
FROM credited WHERE r = 1 GROUP BY 1, 2, 3
"""

WEEKLY_DISTRIBUTION_PRICES_SQL = f"""
WITH {_TYPED_PRICES}, {_CUT_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY num_cnpj ORDER BY arquivo DESC, linha ASC) AS r FROM cut WHERE sig_uf = 'RJ'),
rows_ AS (
  SELECT CAST(date_trunc('week', t.dat_coleta) AS DATE) AS week, c.nom_municipio AS city, {_label('t.nom_produto')} AS product,
         upper(t.nom_tipo_operacao) AS operation, t.num_cnpj, CAST(t.val_coleta AS DOUBLE) AS p
  FROM typed t JOIN ranked c ON c.num_cnpj = t.num_cnpj AND c.r = 1 WHERE t.dat_coleta IS NOT NULL AND t.val_coleta > 0),
sales AS (SELECT week, city, product, avg(p) AS mean FROM rows_ WHERE operation = 'VENDA' GROUP BY 1, 2, 3),
bought AS (
  SELECT week, city, product, count(DISTINCT num_cnpj) AS n, avg(p) AS mean, stddev_samp(p) AS sd, min(p) AS low, max(p) AS high
  FROM rows_ WHERE operation = 'COMPRA' GROUP BY 1, 2, 3)
SELECT b.week AS data_inicial, CAST(b.week + INTERVAL 6 DAY AS DATE) AS data_final, b.city AS municipio, b.product AS produto,
       n AS numero_de_postos, b.mean AS preco_medio_distribuicao, sd AS desvio_padrao_distribuicao, low AS preco_minimo_distribuicao,
       high AS preco_maximo_distribuicao, round(s.mean - b.mean, 6) AS margem_media_revenda
FROM bought b LEFT JOIN sales s ON s.week = b.week AND s.city IS NOT DISTINCT FROM b.city AND s.product IS NOT DISTINCT FROM b.product
"""

FACILITY_SUBTYPES_SQL = """
WITH months AS (SELECT row_number() OVER () AS n, co_unidade, competencia FROM estabelecimentos WHERE co_estado_gestor = 33),
ranked AS (
  SELECT m.*, c.competencia AS snapshot, c.co_tipo_unidade, c.co_sub_tipo_unidade,
         row_number() OVER (PARTITION BY m.n ORDER BY c.competencia DESC NULLS LAST) AS r
  FROM months m LEFT JOIN complementos_estab c
    ON c.co_unidade = m.co_unidade AND c.competencia <= m.competencia AND c.co_tipo_unidade IS NOT NULL)
SELECT r.co_unidade, r.competencia, snapshot, r.co_tipo_unidade,
       (SELECT min(descricao) FROM dominios_cnes d WHERE d.tabela = 'tbTipoUnidade' AND d.codigo = r.co_tipo_unidade) AS ds_tipo_unidade,
       co_sub_tipo_unidade, (SELECT min(descricao) FROM listas_cnes l WHERE l.tabela = 'tbSubTipo' AND l.codigo_pai = r.co_tipo_unidade
                             AND l.codigo = r.co_sub_tipo_unidade) AS ds_sub_tipo_unidade
FROM ranked r WHERE r.r = 1
"""

_MEMBERS = """members AS (
  SELECT co_municipio, co_unidade, competencia, co_area, seq_equipe, unnest(membros) AS m
  FROM equipes_saude WHERE CAST(co_municipio AS VARCHAR) LIKE '33%')"""


def _listed(name: str, code: str) -> str:
    return f"(SELECT min(descricao) FROM listas_cnes l WHERE l.tabela = '{name}' AND l.codigo = {code})"


FACILITY_STAFF_SQL = f"""
WITH {_MEMBERS}
SELECT co_municipio, co_unidade, competencia, co_area, seq_equipe, m.co_profissional_sus AS co_profissional_sus,
       {_listed('profissionais', 'm.co_profissional_sus')} AS no_profissional, m.co_cbo AS co_cbo,
       {_listed('tbAtividadeProfissional', 'm.co_cbo')} AS ds_atividade_profissional, {_listed('vinculo', 'm.ind_vinculacao')} AS ds_vinculo,
       {_listed('cargo', 'm.ind_vinculacao')} AS ds_cargo, {_listed('contrato', 'm.ind_vinculacao')} AS ds_contrato,
       m.ind_vinculacao AS ind_vinculacao, m.tp_sus_nao_sus AS tp_sus_nao_sus
FROM members
"""

CONCURRENT_STAFF_SQL = f"""
WITH {_MEMBERS}, people AS (
  SELECT competencia, m.co_profissional_sus AS person, count(DISTINCT co_unidade) AS facilities, count(DISTINCT co_municipio) AS cities,
         count(DISTINCT (co_municipio, co_area, seq_equipe)) AS teams, count(DISTINCT m.ind_vinculacao) AS links
  FROM members WHERE m.co_profissional_sus IS NOT NULL GROUP BY 1, 2)
SELECT competencia, person AS co_profissional_sus, {_listed('profissionais', 'person')} AS no_profissional, facilities, cities, teams, links
FROM people WHERE facilities >= 2
"""

CITY_HEALTH_NETWORK_SQL = f"""
WITH flags AS ({FACILITY_PUBLIC_FLAG_SQL}),
counted AS (SELECT DISTINCT co_unidade, competencia, co_municipio_gestor FROM estabelecimentos
            WHERE co_estado_gestor = 33 AND co_municipio_gestor IS NOT NULL),
beds AS (SELECT c.competencia, c.co_municipio_gestor, sum(coalesce(b.qt_sus, 0)) AS n
         FROM (SELECT DISTINCT * FROM leitos_estab) b JOIN counted c USING (co_unidade, competencia) GROUP BY 1, 2),
active AS (SELECT c.competencia, c.co_municipio_gestor, t.membros FROM equipes_saude t JOIN counted c USING (co_unidade, competencia)
           WHERE t.cd_tp_desativ IS NULL),
teams AS (SELECT competencia, co_municipio_gestor, count(*) AS n FROM active GROUP BY 1, 2),
people AS (SELECT competencia, co_municipio_gestor, count(DISTINCT m.co_profissional_sus) AS n
           FROM (SELECT competencia, co_municipio_gestor, unnest(membros) AS m FROM active) GROUP BY 1, 2),
cities AS (SELECT c.competencia, c.co_municipio_gestor, count(*) AS facilities, count(*) FILTER (f.tp_sus = 'Sim') AS public_facilities
           FROM counted c JOIN flags f USING (co_unidade, competencia) GROUP BY 1, 2)
SELECT competencia, co_municipio_gestor, (SELECT min(descricao) FROM dominios_cnes d WHERE d.tabela = 'municipios' AND d.codigo = co_municipio_gestor) AS nm_municipio,
       facilities, public_facilities, CAST(coalesce(b.n, 0) AS BIGINT) AS qt_sus, coalesce(t.n, 0) AS teams, coalesce(p.n, 0) AS members
FROM cities LEFT JOIN beds b USING (competencia, co_municipio_gestor) LEFT JOIN teams t USING (competencia, co_municipio_gestor)
     LEFT JOIN people p USING (competencia, co_municipio_gestor)
"""

CONTRACT_ITEM_VALUES_SQL = f"""
WITH typed AS ({CLEAN_CONTRACT_ITEMS_SQL}), classes AS ({CLASSIFY_ITEMS_SQL}),
lines AS (SELECT t.contratacao, c.tp_item, CAST(t.qtd * t.vl_unit + t.qtd_aditiv_supr * t.vl_unit_aditiv_supr AS DECIMAL(30,4)) AS v
          FROM typed t JOIN classes c USING (id)),
sums AS (SELECT contratacao, sum(v) AS total, sum(v) FILTER (tp_item = 1) AS p, sum(v) FILTER (tp_item = 2) AS s,
                sum(v) FILTER (tp_item = 3) AS e, sum(v) FILTER (tp_item IS NULL) AS u, count(*) AS n FROM lines GROUP BY 1),
every AS (SELECT contratacao, count(*) AS n FROM itens_contratos GROUP BY 1),
estimates AS (SELECT contratacao, sum({_amount(AMOUNT_COLUMNS['vl_estimado'])}) AS v FROM contratos GROUP BY 1)
SELECT contratacao, CAST(x.v AS DECIMAL(30,4)) AS vl_estimado, {", ".join(f"CAST(coalesce(s.{c}, 0) AS DECIMAL(30,4)) AS {n}" for c, n in
       (("total", "vl_itens"), ("p", "vl_produtos"), ("s", "vl_servicos"), ("e", "vl_despesas"), ("u", "vl_sem_classe")))},
       CAST(coalesce(s.total, 0) - x.v AS DECIMAL(30,4)) AS diferenca, coalesce(s.n, 0) AS item_lines, coalesce(every.n, 0) - coalesce(s.n, 0) AS rejected_lines
FROM estimates x FULL JOIN every USING (contratacao) LEFT JOIN sums s USING (contratacao)
"""

STAFF_HISTORY_SQL = f"""
WITH {_MEMBERS}, months AS (SELECT competencia, row_number() OVER (ORDER BY competencia) AS n FROM (SELECT DISTINCT competencia FROM equipes_saude)),
present AS (SELECT DISTINCT m.co_profissional_sus AS person, co_unidade, competencia, n FROM members JOIN months USING (competencia) WHERE m.co_profissional_sus <> ''),
stays AS (SELECT *, n - row_number() OVER (PARTITION BY person, co_unidade ORDER BY n) AS stay FROM present),
jobs AS (SELECT DISTINCT m.co_profissional_sus AS person, co_unidade, competencia, m.co_cbo AS cbo FROM members)
SELECT s.person AS co_profissional_sus, {_listed('profissionais', 's.person')} AS no_profissional, s.co_unidade, min(s.competencia) AS first_month,
       max(s.competencia) AS last_month, count(DISTINCT n) AS months, coalesce(list_sort(list(DISTINCT cbo) FILTER (cbo IS NOT NULL)), []) AS occupations
FROM stays s JOIN jobs j ON j.person = s.person AND j.co_unidade = s.co_unidade AND j.competencia = s.competencia
GROUP BY s.person, s.co_unidade, s.stay
"""

SURVEY_RESULTS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY globalid ORDER BY data_resp DESC NULLS LAST, tp_form DESC, {", ".join(f"{q} DESC NULLS LAST" for q in _ANSWERS)}) AS r
  FROM respostas_pesquisa),
latest AS (SELECT * FROM ranked WHERE r = 1 AND ({' + '.join(_negative(q) for q in _ANSWERS)}) = 0),
answers AS ({" UNION ALL ".join(f"SELECT tp_form, '{q}' AS question, {q} AS answer FROM latest" for q in _ANSWERS)}),
coded AS (SELECT tp_form, question, CAST({_CODE} AS BIGINT) AS code FROM answers WHERE NOT {_blank('answer')})
SELECT tp_form, question, code, count(*) AS responses, CAST(sum(count(*)) OVER (PARTITION BY tp_form, question) AS BIGINT) AS answered,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY tp_form, question) AS percent
FROM coded GROUP BY 1, 2, 3
"""

_DISTINCT_LINES = f"""distinct_lines AS (
  SELECT min(id) AS id, count(*) AS copies FROM contratos
  GROUP BY {", ".join(["contratacao", "status_contratacao", "unidade", "processo", "objeto", "tipo_de_aquisicao", "criterio_de_julgamento",
                       "fornecedor", "cpfcnpj", *_DATES, *AMOUNT_COLUMNS.values()])}),
lines AS (
  SELECT c.*, d.copies, NULLIF(regexp_replace(cpfcnpj, '[^0-9]', '', 'g'), '') AS tax_id, NULLIF(upper(trim(unidade)), '') AS agency,
         upper(trim(tipo_de_aquisicao)) AS kind
  FROM contratos c JOIN distinct_lines d USING (id) WHERE NULLIF(regexp_replace(cpfcnpj, '[^0-9]', '', 'g'), '') IS NOT NULL)"""

SPLIT_PURCHASES_SQL = f"""
WITH {_DISTINCT_LINES},
purchases AS (
  SELECT agency, tax_id, contratacao, min({_dmy('data_contratacao')}) AS day, sum({_amount(AMOUNT_COLUMNS['vl_estimado'])}) AS v
  FROM lines WHERE kind = 'DISPENSA' AND agency IS NOT NULL AND {_dmy('data_contratacao')} IS NOT NULL AND NOT ({' OR '.join(_dmy_bad(d) for d in _DATES)})
  GROUP BY 1, 2, 3 HAVING v > 0 AND v <= 50000),
steps AS (SELECT *, CASE WHEN day - lag(day) OVER w <= 30 THEN 0 ELSE 1 END AS starts FROM purchases WINDOW w AS (PARTITION BY agency, tax_id ORDER BY day, contratacao)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY agency, tax_id ORDER BY day, contratacao) AS run FROM steps)
SELECT agency AS orgao, tax_id AS cpf_cnpj, min(day) AS dt_primeira, max(day) AS dt_ultima, count(*) AS purchases, CAST(sum(v) AS DECIMAL(30,4)) AS vl_total
FROM runs GROUP BY agency, tax_id, run HAVING sum(v) > 50000
"""

SUPPLIER_AUDIT_PROFILE_SQL = f"""
WITH {_DISTINCT_LINES}, faulty AS ({CONTRACT_QUALITY_CHECKS_SQL}), names AS ({SUPPLIER_DIMENSION_SQL}), split AS ({SPLIT_PURCHASES_SQL}),
per_id AS (SELECT cpf_cnpj, count(*) AS n, sum(vl_total) AS v FROM split GROUP BY 1),
sums AS (
  SELECT tax_id AS cpf_cnpj, count(DISTINCT contratacao) AS contracts, count(DISTINCT agency) AS agencies, sum({_amount('valor_total_pago_r')}) AS paid,
         coalesce(sum({_amount('valor_total_pago_r')}) FILTER (kind IN ('DISPENSA', 'INEXIGIBILIDADE')), 0) AS direct,
         sum(copies - 1) AS duplicates, count(*) FILTER (id IN (SELECT id FROM faulty)) AS failed
  FROM lines GROUP BY 1)
SELECT s.cpf_cnpj, n.fornecedor, contracts, agencies, CAST(paid AS DECIMAL(30,4)) AS vl_pago, CAST(direct AS DECIMAL(30,4)) AS vl_sem_licitacao,
       CAST(duplicates AS BIGINT) AS duplicate_lines, failed AS failed_lines, coalesce(p.n, 0) AS split_runs, CAST(coalesce(p.v, 0) AS DECIMAL(30,4)) AS vl_split
FROM sums s LEFT JOIN names n USING (cpf_cnpj) LEFT JOIN per_id p USING (cpf_cnpj)
"""

NEAREST_MATERNITY_SQL = f"""
WITH places AS (SELECT * FROM ({FACILITY_LAST_KNOWN_LOCATION_SQL}) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
rows_ AS (SELECT row_number() OVER () AS n, e.co_unidade, e.competencia, radians(p.latitude) AS y, radians(p.longitude) AS x
          FROM estabelecimentos e LEFT JOIN places p USING (co_unidade) WHERE e.co_estado_gestor = 33),
maternities AS (SELECT DISTINCT co_unidade, competencia, y, x FROM rows_ r WHERE y IS NOT NULL AND EXISTS (
  SELECT 1 FROM leitos_estab b JOIN dominios_cnes d ON d.tabela = 'tbLeito' AND d.codigo = b.co_leito AND d.codigo_tipo = 4
  WHERE b.co_unidade = r.co_unidade AND b.competencia = r.competencia AND b.qt_sus > 0)),
pairs AS (SELECT r.n, m.co_unidade AS id, 2 * 6371 * asin(sqrt(least(1, pow(sin((r.y - m.y) / 2), 2) + cos(r.y) * cos(m.y) * pow(sin((r.x - m.x) / 2), 2)))) AS km
          FROM rows_ r JOIN maternities m ON m.competencia = r.competencia WHERE r.y IS NOT NULL),
best AS (SELECT n, arg_min(id, (km, id)) AS id, min(km) AS km FROM pairs GROUP BY n)
SELECT r.co_unidade, r.competencia, b.id AS co_maternidade, b.km AS distancia_km FROM rows_ r LEFT JOIN best b USING (n)
"""

PARALLEL_PRICING_SQL = f"""
WITH {_TYPED_PRICES}, {_CUT_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY num_cnpj ORDER BY arquivo DESC, linha ASC) AS r FROM cut WHERE sig_uf = 'RJ'),
weekly AS (
  SELECT c.nom_municipio AS city, {_label('t.nom_produto')} AS product, t.num_cnpj AS station, CAST(date_trunc('week', t.dat_coleta) AS DATE) AS week,
         CAST(arg_max(t.val_coleta, (t.dat_coleta, t.seq_preco_posto)) AS DOUBLE) AS price
  FROM typed t JOIN ranked c ON c.num_cnpj = t.num_cnpj AND c.r = 1
  WHERE upper(t.nom_tipo_operacao) = 'VENDA' AND t.dat_coleta IS NOT NULL AND t.val_coleta > 0 GROUP BY 1, 2, 3, 4),
moves AS (SELECT *, price - avg(price) OVER (PARTITION BY product, week) AS d FROM weekly)
SELECT a.city AS municipio, a.product AS produto, a.station AS posto_a, b.station AS posto_b, count(*) AS weeks, count(*) FILTER (a.price = b.price) AS same_price_weeks,
       CASE WHEN max(a.d) - min(a.d) > 0.000001 AND max(b.d) - min(b.d) > 0.000001 THEN corr(a.d, b.d) END AS correlation
FROM moves a JOIN moves b ON a.city = b.city AND a.product = b.product AND a.week = b.week AND a.station < b.station
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 8
"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "contract_summary": CONTRACT_SUMMARY_SQL,
        "procurement_refresh": CONTRACT_SUMMARY_SQL,
        "clean_contracts": CLEAN_CONTRACTS_SQL,
        "clean_contract_items": CLEAN_CONTRACT_ITEMS_SQL,
        "items_per_contract": ITEMS_PER_CONTRACT_SQL,
        "classify_items": CLASSIFY_ITEMS_SQL,
        "items_to_classify": ITEMS_TO_CLASSIFY_SQL,
        "supplier_dimension": SUPPLIER_DIMENSION_SQL,
        "contract_quality_checks": CONTRACT_QUALITY_CHECKS_SQL,
        "duplicate_contract_lines": DUPLICATE_CONTRACT_LINES_SQL,
        "top_suppliers_per_agency": TOP_SUPPLIERS_PER_AGENCY_SQL,
        "agency_monthly_spend": AGENCY_MONTHLY_SPEND_SQL,
        "item_unit_price_stats": ITEM_UNIT_PRICE_STATS_SQL,
        "item_lines_stream": ITEM_LINES_STREAM_SQL,
        "procurement_change_check": PROCUREMENT_CHANGE_CHECK_SQL,
        "health_facilities": HEALTH_FACILITIES_SQL,
        "health_registry_load": HEALTH_FACILITIES_SQL,
        "facility_beds": FACILITY_BEDS_SQL,
        "facility_equipment": FACILITY_EQUIPMENT_SQL,
        "facility_public_flag": FACILITY_PUBLIC_FLAG_SQL,
        "select_snapshots": SELECT_SNAPSHOTS_SQL,
        "facility_last_known_location": FACILITY_LAST_KNOWN_LOCATION_SQL,
        "facility_presence_changes": FACILITY_PRESENCE_CHANGES_SQL,
        "beds_by_city": BEDS_BY_CITY_SQL,
        "facility_counts_by_type": FACILITY_COUNTS_BY_TYPE_SQL,
        "number_facility_rows": NUMBER_FACILITY_ROWS_SQL,
        "parse_station_register": PARSE_STATION_REGISTER_SQL,
        "current_station_register": CURRENT_STATION_REGISTER_SQL,
        "fuel_station_load": CURRENT_STATION_REGISTER_SQL,
        "station_prices": STATION_PRICES_SQL,
        "weekly_city_price_survey": WEEKLY_CITY_PRICE_SURVEY_SQL,
        "latest_price_per_station": LATEST_PRICE_PER_STATION_SQL,
        "price_changes": PRICE_CHANGES_SQL,
        "prices_after_mark": PRICES_AFTER_MARK_SQL,
        "price_stream_dedup": PRICE_STREAM_DEDUP_SQL,
        "facility_subtypes": FACILITY_SUBTYPES_SQL,
        "facility_staff": FACILITY_STAFF_SQL,
        "concurrent_staff": CONCURRENT_STAFF_SQL,
        "city_health_network": CITY_HEALTH_NETWORK_SQL,
        "contract_item_values": CONTRACT_ITEM_VALUES_SQL,
        "staff_history": STAFF_HISTORY_SQL,
        "nearest_maternity": NEAREST_MATERNITY_SQL,
        "split_purchases": SPLIT_PURCHASES_SQL,
        "supplier_audit_profile": SUPPLIER_AUDIT_PROFILE_SQL,
        "survey_results": SURVEY_RESULTS_SQL,
        "crime_matrix": CRIME_MATRIX_SQL,
        "offence_quarter_totals": OFFENCE_QUARTER_TOTALS_SQL,
        "survey_ingest": SURVEY_INGEST_SQL,
        "survey_answers_long": SURVEY_ANSWERS_LONG_SQL,
        "survey_answer_codes": SURVEY_ANSWER_CODES_SQL,
        "survey_rejections": SURVEY_REJECTIONS_SQL,
        "survey_facility_responses": SURVEY_FACILITY_RESPONSES_SQL,
    }
