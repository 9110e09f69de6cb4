-- Outcome of every source row of the health-plan schema, written out table by table
-- in DuckDB SQL as an independent statement of the validation rules. Each table's
-- foreign keys are checked against the rows its parent's validation accepts.
-- The statement is a WITH list; a final SELECT is appended by the caller.
WITH
municipalities_c AS (
  SELECT
    TRY_CAST(cd_munic AS DECIMAL(7,0)) AS CD_MUNIC, nm_munic AS NM_MUNIC, sg_uf AS SG_UF,
    cd_ibge AS CD_IBGE,
    CASE WHEN regexp_matches(regexp_replace(dt_criacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$')
         THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_criacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_CRIACAO,
    CASE WHEN (cd_munic IS NOT NULL AND TRY_CAST(cd_munic AS DECIMAL(7,0)) IS NULL)
           OR length(nm_munic) > 60 OR length(sg_uf) > 2 OR length(cd_ibge) > 7 THEN 'length'
         WHEN cd_munic IS NULL THEN 'null_key' END AS row_o
  FROM src_municipalities
),
municipalities_d AS (
  SELECT CD_MUNIC FROM municipalities_c WHERE row_o IS NULL GROUP BY CD_MUNIC HAVING count(*) > 1
),
municipalities_o AS (
  SELECT c.*,
    CASE WHEN row_o IS NOT NULL THEN row_o
         WHEN d.CD_MUNIC IS NOT NULL THEN 'duplicate_key'
         WHEN NOT coalesce(NM_MUNIC IS NOT NULL, false) THEN 'check:C_MUN_NOME_NN'
         WHEN NOT coalesce(SG_UF IN ('AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO'), SG_UF IS NULL) THEN 'check:C_MUN_UF'
         ELSE 'accepted' END AS outcome
  FROM municipalities_c c LEFT JOIN municipalities_d d ON c.CD_MUNIC = d.CD_MUNIC
),
cooperatives_c AS (
  SELECT
    TRY_CAST(cd_coop AS DECIMAL(4,0)) AS CD_COOP, nm_coop AS NM_COOP,
    TRY_CAST(cd_munic AS DECIMAL(7,0)) AS CD_MUNIC,
    CASE WHEN nr_banco IS NULL OR regexp_matches(nr_banco, '^\s*$') THEN '000' ELSE nr_banco END AS NR_BANCO,
    CASE WHEN ie_ativa IS NULL OR regexp_matches(ie_ativa, '^\s*$') THEN 'S' ELSE ie_ativa END AS IE_ATIVA,
    (cd_coop IS NOT NULL AND TRY_CAST(cd_coop AS DECIMAL(4,0)) IS NULL)
      OR (cd_munic IS NOT NULL AND TRY_CAST(cd_munic AS DECIMAL(7,0)) IS NULL)
      OR length(nm_coop) > 60
      OR length(CASE WHEN nr_banco IS NULL OR regexp_matches(nr_banco, '^\s*$') THEN '000' ELSE nr_banco END) > 3
      OR length(CASE WHEN ie_ativa IS NULL OR regexp_matches(ie_ativa, '^\s*$') THEN 'S' ELSE ie_ativa END) > 1 AS too_long
  FROM src_cooperatives
),
cooperatives_o AS (
  SELECT c.*,
    CASE WHEN too_long THEN 'length'
         WHEN NOT coalesce(IE_ATIVA IN ('S','N'), IE_ATIVA IS NULL) THEN 'check:C_COOP_ATIVA'
         WHEN m.CD_MUNIC IS NULL THEN 'fk:MUNICIPALITIES.CD_MUNIC'
         ELSE 'accepted' END AS outcome
  FROM cooperatives_c c
  LEFT JOIN (SELECT DISTINCT CD_MUNIC FROM municipalities_o WHERE outcome = 'accepted') m ON c.CD_MUNIC = m.CD_MUNIC
),
plans_c AS (
  SELECT *,
    CASE WHEN vl_t IS NULL THEN NULL
         WHEN NOT regexp_matches(vl_t, '^[+-]?\d+(\.\d+)?$') THEN 'type'
         WHEN TRY_CAST(vl_t AS DECIMAL(10,2)) IS NULL THEN 'length' END AS vl_status
  FROM (
    SELECT
      cd_plano AS cd_plano_src, TRY_CAST(cd_plano AS DECIMAL(6,0)) AS CD_PLANO, nm_plano AS NM_PLANO,
      cd_abrangencia AS CD_ABRANGENCIA,
      CASE WHEN sg_rede IS NULL OR regexp_matches(sg_rede, '^\s*$') THEN 'BAS' ELSE sg_rede END AS SG_REDE,
      tp_contratacao AS TP_CONTRATACAO,
      regexp_replace(CASE WHEN vl_mensalidade IS NULL OR regexp_matches(vl_mensalidade, '^\s*$') THEN '0' ELSE vl_mensalidade END,
                     '^\s+|\s+$', '', 'g') AS vl_t
    FROM src_plans
  )
),
plans_r AS (
  SELECT *,
    CASE WHEN vl_status IS NULL THEN TRY_CAST(vl_t AS DECIMAL(10,2)) END AS VL_MENSALIDADE,
    CASE WHEN vl_status = 'type' THEN 'type'
         WHEN vl_status = 'length' OR (cd_plano_src IS NOT NULL AND CD_PLANO IS NULL)
           OR length(NM_PLANO) > 60 OR length(CD_ABRANGENCIA) > 2 OR length(SG_REDE) > 3
           OR length(TP_CONTRATACAO) > 1 THEN 'length'
         WHEN cd_plano_src IS NULL THEN 'null_key' END AS row_o
  FROM plans_c
),
plans_d AS (SELECT CD_PLANO FROM plans_r WHERE row_o IS NULL GROUP BY CD_PLANO HAVING count(*) > 1),
plans_o AS (
  SELECT r.*,
    CASE WHEN row_o IS NOT NULL THEN row_o
         WHEN d.CD_PLANO IS NOT NULL THEN 'duplicate_key'
         WHEN NOT coalesce(TP_CONTRATACAO IN ('I','F','E','A'), TP_CONTRATACAO IS NULL) THEN 'check:C_PLANO_TPCONTR'
         WHEN NOT coalesce(VL_MENSALIDADE >= 0, false) THEN 'check:C_PLANO_VALOR'
         ELSE 'accepted' END AS outcome
  FROM plans_r r LEFT JOIN plans_d d ON r.CD_PLANO = d.CD_PLANO
),
people_c AS (
  SELECT
    TRY_CAST(cd_pessoa AS DECIMAL(12,0)) AS CD_PESSOA, nm_pessoa AS NM_PESSOA,
    CASE WHEN tp_pessoa IS NULL OR regexp_matches(tp_pessoa, '^\s*$') THEN 'F' ELSE tp_pessoa END AS TP_PESSOA,
    nr_cpf_cnpj AS NR_CPF_CNPJ, sg_sexo AS SG_SEXO, nm_mae AS NM_MAE, ds_email AS DS_EMAIL,
    CASE WHEN (cd_pessoa IS NOT NULL AND TRY_CAST(cd_pessoa AS DECIMAL(12,0)) IS NULL)
           OR length(nm_pessoa) > 70
           OR length(CASE WHEN tp_pessoa IS NULL OR regexp_matches(tp_pessoa, '^\s*$') THEN 'F' ELSE tp_pessoa END) > 1
           OR length(nr_cpf_cnpj) > 14 OR length(sg_sexo) > 1 OR length(nm_mae) > 70 OR length(ds_email) > 60 THEN 'length'
         WHEN cd_pessoa IS NULL THEN 'null_key' END AS row_o
  FROM src_people
),
people_d AS (SELECT CD_PESSOA FROM people_c WHERE row_o IS NULL GROUP BY CD_PESSOA HAVING count(*) > 1),
people_o AS (
  SELECT c.*,
    CASE WHEN row_o IS NOT NULL THEN row_o
         WHEN d.CD_PESSOA IS NOT NULL THEN 'duplicate_key'
         WHEN NOT coalesce(NM_PESSOA IS NOT NULL, false) THEN 'check:C_PES_NOME_NN'
         WHEN NOT coalesce(SG_SEXO IN ('M','F'), SG_SEXO IS NULL) THEN 'check:C_PES_SEXO'
         WHEN NOT coalesce(TP_PESSOA IN ('F','J'), TP_PESSOA IS NULL) THEN 'check:C_PES_TPPESSOA'
         ELSE 'accepted' END AS outcome
  FROM people_c c LEFT JOIN people_d d ON c.CD_PESSOA = d.CD_PESSOA
),
contracts_c AS (
  SELECT *,
    CASE WHEN NOT regexp_matches(qt_t, '^[+-]?\d+(\.\d+)?$') THEN 'type'
         WHEN TRY_CAST(qt_t AS DECIMAL(7,0)) IS NULL THEN 'length' END AS qt_status
  FROM (
    SELECT
      cd_contrato_venda AS key_src, TRY_CAST(cd_contrato_venda AS DECIMAL(12,0)) AS CD_CONTRATO_VENDA,
      cd_coop AS coop_src, TRY_CAST(cd_coop AS DECIMAL(4,0)) AS CD_COOP,
      cd_plano AS plano_src, TRY_CAST(cd_plano AS DECIMAL(6,0)) AS CD_PLANO,
      nm_contratante AS NM_CONTRATANTE,
      CASE WHEN tp_contrato IS NULL OR regexp_matches(tp_contrato, '^\s*$') THEN 'PF' ELSE tp_contrato END AS TP_CONTRATO,
      regexp_replace(CASE WHEN qt_vidas IS NULL OR regexp_matches(qt_vidas, '^\s*$') THEN '0' ELSE qt_vidas END,
                     '^\s+|\s+$', '', 'g') AS qt_t
    FROM src_contracts
  )
),
contracts_r AS (
  SELECT *,
    CASE WHEN qt_status IS NULL THEN TRY_CAST(qt_t AS DECIMAL(7,0)) END AS QT_VIDAS,
    CASE WHEN qt_status = 'type' THEN 'type'
         WHEN qt_status = 'length'
           OR (key_src IS NOT NULL AND CD_CONTRATO_VENDA IS NULL)
           OR (coop_src IS NOT NULL AND CD_COOP IS NULL)
           OR (plano_src IS NOT NULL AND CD_PLANO IS NULL)
           OR length(NM_CONTRATANTE) > 80 OR length(TP_CONTRATO) > 2 THEN 'length'
         WHEN key_src IS NULL THEN 'null_key' END AS row_o
  FROM contracts_c
),
contracts_d AS (
  SELECT CD_CONTRATO_VENDA FROM contracts_r WHERE row_o IS NULL GROUP BY CD_CONTRATO_VENDA HAVING count(*) > 1
),
contracts_o AS (
  SELECT r.*,
    CASE WHEN row_o IS NOT NULL THEN row_o
         WHEN d.CD_CONTRATO_VENDA IS NOT NULL THEN 'duplicate_key'
         WHEN NOT coalesce(TP_CONTRATO IN ('PF','PJ','AD'), TP_CONTRATO IS NULL) THEN 'check:C_CONTR_TIPO'
         WHEN NOT coalesce(QT_VIDAS >= 0, false) THEN 'check:C_CONTR_VIDAS'
         WHEN co.CD_COOP IS NULL THEN 'fk:COOPERATIVES.CD_COOP'
         WHEN pl.CD_PLANO IS NULL THEN 'fk:PLANS.CD_PLANO'
         ELSE 'accepted' END AS outcome
  FROM contracts_r r
  LEFT JOIN contracts_d d ON r.CD_CONTRATO_VENDA = d.CD_CONTRATO_VENDA
  LEFT JOIN (SELECT DISTINCT CD_COOP FROM cooperatives_o WHERE outcome = 'accepted') co ON r.CD_COOP = co.CD_COOP
  LEFT JOIN (SELECT DISTINCT CD_PLANO FROM plans_o WHERE outcome = 'accepted') pl ON r.CD_PLANO = pl.CD_PLANO
),
members_c AS (
  SELECT
    cd_beneficiario AS key_src, TRY_CAST(cd_beneficiario AS DECIMAL(12,0)) AS CD_BENEFICIARIO,
    cd_carteira AS CD_CARTEIRA,
    cd_coop AS coop_src, TRY_CAST(cd_coop AS DECIMAL(4,0)) AS CD_COOP,
    cd_coop_atend AS coop_atend_src, TRY_CAST(cd_coop_atend AS DECIMAL(4,0)) AS CD_COOP_ATEND,
    cd_contrato_venda AS contrato_src, TRY_CAST(cd_contrato_venda AS DECIMAL(12,0)) AS CD_CONTRATO_VENDA,
    cd_pessoa AS pessoa_src, TRY_CAST(cd_pessoa AS DECIMAL(12,0)) AS CD_PESSOA,
    CASE WHEN tp_dependencia IS NULL OR regexp_matches(tp_dependencia, '^\s*$') THEN 'T' ELSE tp_dependencia END AS TP_DEPENDENCIA,
    CASE WHEN regexp_matches(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$')
         THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_inclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_INCLUSAO,
    CASE WHEN regexp_matches(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$')
         THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_exclusao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_EXCLUSAO,
    CASE WHEN ie_situacao IS NULL OR regexp_matches(ie_situacao, '^\s*$') THEN 'A' ELSE ie_situacao END AS IE_SITUACAO,
    CASE WHEN regexp_matches(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$')
         THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_atualizacao, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_ATUALIZACAO,
    'MIGRACAO' AS TP_ORIGEM, export_batch
  FROM src_members
),
members_r AS (
  SELECT *,
    CASE WHEN (key_src IS NOT NULL AND CD_BENEFICIARIO IS NULL)
           OR (coop_src IS NOT NULL AND CD_COOP IS NULL)
           OR (coop_atend_src IS NOT NULL AND CD_COOP_ATEND IS NULL)
           OR (contrato_src IS NOT NULL AND CD_CONTRATO_VENDA IS NULL)
           OR (pessoa_src IS NOT NULL AND CD_PESSOA IS NULL)
           OR length(CD_CARTEIRA) > 17 OR length(TP_DEPENDENCIA) > 1 OR length(IE_SITUACAO) > 1 THEN 'length'
         WHEN key_src IS NULL THEN 'null_key' END AS row_o
  FROM members_c
),
members_d AS (
  SELECT CD_BENEFICIARIO FROM members_r WHERE row_o IS NULL GROUP BY CD_BENEFICIARIO HAVING count(*) > 1
),
members_o AS (
  SELECT r.*,
    CASE WHEN row_o IS NOT NULL THEN row_o
         WHEN d.CD_BENEFICIARIO IS NOT NULL THEN 'duplicate_key'
         WHEN NOT coalesce(DT_EXCLUSAO IS NULL OR DT_EXCLUSAO >= DT_INCLUSAO, false) THEN 'check:C_BEN_DATAS'
         WHEN NOT coalesce(DT_INCLUSAO IS NOT NULL, false) THEN 'check:C_BEN_DTINC_NN'
         WHEN NOT coalesce(IE_SITUACAO IN ('A','S','C'), IE_SITUACAO IS NULL) THEN 'check:C_BEN_SITUACAO'
         WHEN NOT coalesce(TP_DEPENDENCIA IN ('T','C','F','A','O'), TP_DEPENDENCIA IS NULL) THEN 'check:C_BEN_TPDEP'
         WHEN c1.CD_COOP IS NULL THEN 'fk:COOPERATIVES.CD_COOP'
         WHEN c2.CD_COOP IS NULL THEN 'fk:COOPERATIVES.CD_COOP_ATEND'
         WHEN ct.CD_CONTRATO_VENDA IS NULL THEN 'fk:CONTRACTS.CD_CONTRATO_VENDA'
         WHEN pe.CD_PESSOA IS NULL THEN 'fk:PEOPLE.CD_PESSOA'
         ELSE 'accepted' END AS outcome
  FROM members_r r
  LEFT JOIN members_d d ON r.CD_BENEFICIARIO = d.CD_BENEFICIARIO
  LEFT JOIN (SELECT DISTINCT CD_COOP FROM cooperatives_o WHERE outcome = 'accepted') c1 ON r.CD_COOP = c1.CD_COOP
  LEFT JOIN (SELECT DISTINCT CD_COOP FROM cooperatives_o WHERE outcome = 'accepted') c2 ON r.CD_COOP_ATEND = c2.CD_COOP
  LEFT JOIN (SELECT DISTINCT CD_CONTRATO_VENDA FROM contracts_o WHERE outcome = 'accepted') ct
         ON r.CD_CONTRATO_VENDA = ct.CD_CONTRATO_VENDA
  LEFT JOIN (SELECT DISTINCT CD_PESSOA FROM people_o WHERE outcome = 'accepted') pe ON r.CD_PESSOA = pe.CD_PESSOA
)
,
addresses_c AS (
  SELECT
    cd_end AS key_src, TRY_CAST(cd_end AS DECIMAL(12,0)) AS CD_END,
    cd_pessoa AS pessoa_src, TRY_CAST(cd_pessoa AS DECIMAL(12,0)) AS CD_PESSOA,
    cd_munic AS munic_src, TRY_CAST(cd_munic AS DECIMAL(7,0)) AS CD_MUNIC,
    CASE WHEN tp_endereco IS NULL OR regexp_matches(tp_endereco, '^\s*$') THEN 'R' ELSE tp_endereco END AS TP_ENDERECO,
    ds_logradouro AS DS_LOGRADOURO,
    CASE WHEN nr_numero IS NULL OR regexp_matches(nr_numero, '^\s*$') THEN 'S/N' ELSE nr_numero END AS NR_NUMERO,
    ds_complemento AS DS_COMPLEMENTO, nm_bairro AS NM_BAIRRO, nr_cep AS NR_CEP
  FROM src_addresses
),
addresses_r AS (
  SELECT *,
    CASE WHEN (key_src IS NOT NULL AND CD_END IS NULL) OR (pessoa_src IS NOT NULL AND CD_PESSOA IS NULL)
           OR (munic_src IS NOT NULL AND CD_MUNIC IS NULL)
           OR length(TP_ENDERECO) > 1 OR length(DS_LOGRADOURO) > 80 OR length(NR_NUMERO) > 6
           OR length(DS_COMPLEMENTO) > 40 OR length(NM_BAIRRO) > 40 OR length(NR_CEP) > 8 THEN 'length'
         WHEN key_src IS NULL THEN 'null_key' END AS row_o
  FROM addresses_c
),
addresses_d AS (SELECT CD_END FROM addresses_r WHERE row_o IS NULL GROUP BY CD_END HAVING count(*) > 1),
addresses_o AS (
  SELECT r.*,
    CASE WHEN row_o IS NOT NULL THEN row_o
         WHEN d.CD_END IS NOT NULL THEN 'duplicate_key'
         WHEN NOT coalesce(TP_ENDERECO IN ('R','C','O'), TP_ENDERECO IS NULL) THEN 'check:C_END_TIPO'
         WHEN mu.CD_MUNIC IS NULL THEN 'fk:MUNICIPALITIES.CD_MUNIC'
         WHEN pe.CD_PESSOA IS NULL THEN 'fk:PEOPLE.CD_PESSOA'
         ELSE 'accepted' END AS outcome
  FROM addresses_r r
  LEFT JOIN addresses_d d ON r.CD_END = d.CD_END
  LEFT JOIN (SELECT DISTINCT CD_MUNIC FROM municipalities_o WHERE outcome = 'accepted') mu ON r.CD_MUNIC = mu.CD_MUNIC
  LEFT JOIN (SELECT DISTINCT CD_PESSOA FROM people_o WHERE outcome = 'accepted') pe ON r.CD_PESSOA = pe.CD_PESSOA
),
providers_c AS (
  SELECT
    cd_prest AS key_src, TRY_CAST(cd_prest AS DECIMAL(12,0)) AS CD_PREST,
    cd_pessoa AS pessoa_src, TRY_CAST(cd_pessoa AS DECIMAL(12,0)) AS CD_PESSOA,
    cd_coop AS coop_src, TRY_CAST(cd_coop AS DECIMAL(4,0)) AS CD_COOP,
    cd_uf_crm AS CD_UF_CRM, nr_crm AS NR_CRM, tp_conselho AS TP_CONSELHO,
    CASE WHEN tp_prestador IS NULL OR regexp_matches(tp_prestador, '^\s*$') THEN 'M' ELSE tp_prestador END AS TP_PRESTADOR,
    CASE WHEN regexp_matches(regexp_replace(dt_credenciamento, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$')
         THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_credenciamento, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_CREDENCIAMENTO,
    CASE WHEN regexp_matches(regexp_replace(dt_descredenciamento, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}(\s.*)?$')
         THEN CAST(try_strptime(regexp_extract(regexp_replace(dt_descredenciamento, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}', 0), '%d/%m/%Y') AS DATE) END AS DT_DESCREDENCIAMENTO
  FROM src_providers
),
providers_r AS (
  SELECT *,
    CASE WHEN (key_src IS NOT NULL AND CD_PREST IS NULL) OR (pessoa_src IS NOT NULL AND CD_PESSOA IS NULL)
           OR (coop_src IS NOT NULL AND CD_COOP IS NULL)
           OR length(CD_UF_CRM) > 2 OR length(NR_CRM) > 10 OR length(TP_CONSELHO) > 5
           OR length(TP_PRESTADOR) > 1 THEN 'length'
         WHEN key_src IS NULL THEN 'null_key' END AS row_o
  FROM providers_c
),
providers_d AS (SELECT CD_PREST FROM providers_r WHERE row_o IS NULL GROUP BY CD_PREST HAVING count(*) > 1),
providers_o AS (
  SELECT r.*,
    CASE WHEN row_o IS NOT NULL THEN row_o
         WHEN d.CD_PREST IS NOT NULL THEN 'duplicate_key'
         WHEN NOT coalesce(DT_DESCREDENCIAMENTO IS NULL OR DT_DESCREDENCIAMENTO >= DT_CREDENCIAMENTO, false)
           THEN 'check:C_PREST_DATAS'
         WHEN NOT coalesce(TP_PRESTADOR IN ('M','C','H','L'), TP_PRESTADOR IS NULL) THEN 'check:C_PREST_TPPREST'
         WHEN uf.SG_UF IS NULL THEN 'fk:MUNICIPALITIES.CD_UF_CRM'
         WHEN co.CD_COOP IS NULL THEN 'fk:COOPERATIVES.CD_COOP'
         WHEN pe.CD_PESSOA IS NULL THEN 'fk:PEOPLE.CD_PESSOA'
         ELSE 'accepted' END AS outcome
  FROM providers_r r
  LEFT JOIN providers_d d ON r.CD_PREST = d.CD_PREST
  LEFT JOIN (SELECT DISTINCT SG_UF FROM municipalities_o WHERE outcome = 'accepted') uf ON r.CD_UF_CRM = uf.SG_UF
  LEFT JOIN (SELECT DISTINCT CD_COOP FROM cooperatives_o WHERE outcome = 'accepted') co ON r.CD_COOP = co.CD_COOP
  LEFT JOIN (SELECT DISTINCT CD_PESSOA FROM people_o WHERE outcome = 'accepted') pe ON r.CD_PESSOA = pe.CD_PESSOA
)
