-- Statement facts from the landed lines, as DuckDB SQL: the same rules as the
-- Spark jobs, written independently, used to check them. Defines three named
-- subqueries for a WITH clause: linhas_atuais (current lines), linhas_limpas
-- (clean lines with the raw key) and fatos (facts with natural keys).
-- {ws} is the whitespace character class, {num} the accepted number notation.
linhas_atuais AS (
    SELECT DISTINCT ON (l.arquivo_origem, l.num_linha) l.*
    FROM fatura_linhas l
    JOIN (
        SELECT arquivo_origem, max(recebido_em) AS recebido_em
        FROM fatura_linhas
        WHERE arquivo_origem LIKE 'Fatura\_%.csv' ESCAPE '\'
        GROUP BY arquivo_origem
    ) u USING (arquivo_origem, recebido_em)
),
campos AS (
    SELECT
        arquivo_origem,
        num_linha,
        data_compra AS data_texto,
        valor_brl_raw,
        regexp_replace(coalesce(data_compra, ''), '^{ws}+|{ws}+$', '', 'g') AS d,
        regexp_replace(coalesce(nome_titular, ''), '^{ws}+|{ws}+$', '', 'g') AS nome_titular,
        regexp_replace(coalesce(final_cartao, ''), '^{ws}+|{ws}+$', '', 'g') AS cartao,
        regexp_replace(coalesce(categoria, ''), '^{ws}+|{ws}+$', '', 'g') AS cat,
        regexp_replace(coalesce(descricao, ''), '^{ws}+|{ws}+$', '', 'g') AS descricao,
        regexp_replace(coalesce(parcela, ''), '^{ws}+|{ws}+$', '', 'g') AS parc,
        regexp_replace(coalesce(valor_usd_raw, ''), '^{ws}+|{ws}+$', '', 'g') AS usd,
        regexp_replace(coalesce(cotacao_raw, ''), '^{ws}+|{ws}+$', '', 'g') AS cot,
        regexp_replace(coalesce(valor_brl_raw, ''), '^{ws}+|{ws}+$', '', 'g') AS brl
    FROM linhas_atuais
),
normalizados AS (
    SELECT *,
        CASE WHEN regexp_full_match(d, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND split_part(d, '/', 3) <> '0000'
             THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END AS data_compra,
        CASE WHEN contains(usd, ',') THEN replace(replace(usd, '.', ''), ',', '.') ELSE usd END AS usd_n,
        CASE WHEN contains(cot, ',') THEN replace(replace(cot, '.', ''), ',', '.') ELSE cot END AS cot_n,
        CASE WHEN contains(brl, ',') THEN replace(replace(brl, '.', ''), ',', '.') ELSE brl END AS brl_n
    FROM campos
),
linhas_limpas AS (
    SELECT
        data_compra,
        nome_titular,
        CASE WHEN cartao LIKE '+%' OR cartao LIKE '-%' THEN left(cartao, 1) || lpad(substr(cartao, 2), 3, '0')
             ELSE lpad(cartao, 4, '0') END AS final_cartao,
        CASE WHEN cat IN ('', '-') THEN 'Não Categorizado' ELSE cat END AS categoria,
        descricao,
        CASE WHEN lower(parc) IN ('única', 'unica', '') THEN 'Única' ELSE parc END AS parcela_texto,
        CAST(CASE WHEN lower(parc) IN ('única', 'unica', '') THEN 1
                  WHEN regexp_full_match(parc, '[0-9]+/[0-9]+') THEN CAST(split_part(parc, '/', 1) AS HUGEINT)
             END AS SMALLINT) AS num_parcela,
        CAST(CASE WHEN lower(parc) IN ('única', 'unica', '') THEN 1
                  WHEN regexp_full_match(parc, '[0-9]+/[0-9]+') THEN CAST(split_part(parc, '/', 2) AS HUGEINT)
             END AS SMALLINT) AS total_parcelas,
        CAST(CASE WHEN regexp_full_match(usd_n, '{num}') AND try_cast(usd_n AS DOUBLE) <> 0 THEN try_cast(usd_n AS DECIMAL(38,18)) END AS DECIMAL(10,2)) AS valor_usd,
        CAST(CASE WHEN regexp_full_match(cot_n, '{num}') AND try_cast(cot_n AS DOUBLE) <> 0 THEN try_cast(cot_n AS DECIMAL(38,18)) END AS DECIMAL(8,4)) AS cotacao,
        CAST(coalesce(CASE WHEN regexp_full_match(brl_n, '{num}') AND try_cast(brl_n AS DOUBLE) <> 0 THEN try_cast(brl_n AS DECIMAL(38,18)) END, 0) AS DECIMAL(12,2)) AS valor_brl,
        arquivo_origem,
        num_linha,
        data_texto,
        valor_brl_raw,
        brl,
        brl_n
    FROM normalizados
),
fatos AS (
    SELECT
        arquivo_origem,
        num_linha,
        data_compra AS data,
        CAST(strftime(data_compra, '%Y%m%d') AS INTEGER) AS id_data,
        nome_titular,
        final_cartao,
        categoria AS nome_categoria,
        descricao AS nome_estabelecimento,
        valor_brl, valor_usd, cotacao, parcela_texto, num_parcela, total_parcelas
    FROM linhas_limpas
    WHERE data_compra IS NOT NULL
)
