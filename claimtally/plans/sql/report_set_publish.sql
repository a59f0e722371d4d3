WITH places AS (
    SELECT unnest(generate_series(1, max(Total_Registros))) AS n FROM conflicting_attributes
), wide AS (
    SELECT string_agg(format('REGISTRO_OPERADORA_Registro{0};Modalidade_Registro{0};UF_Registro{0};', n), '' ORDER BY n)
    FROM places
)
SELECT * FROM (VALUES
    ('despesas', 'CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas;MediaTrimestral',
     (SELECT count(*) FROM consolidate_expenses)),
    ('despesas_desvio_padrao', 'CNPJ;RazaoSocial;DesvioPadrao', (SELECT count(*) FROM expense_volatility)),
    ('despesas_cnpjs_invalidos', 'CNPJ;REG_ANS;RazaoSocial', (SELECT count(*) FROM invalid_id_report)),
    ('despesas_cnpjs_duplicados', 'CNPJ;RazaoSocial1;RazaoSocial2;Trimestre;Ano;ValorDespesas1;ValorDespesas2',
     (SELECT count(*) FROM name_conflict_pairs)),
    ('despesas_operadoras_inconsistencias', concat('CNPJ;', (FROM wide), 'Colunas_Inconsistentes;Total_Registros'),
     (SELECT count(*) FROM conflicting_attributes)),
    ('dados_processados_com_operadoras',
     'CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas;MediaTrimestral;RegistroANS;Modalidade;UF',
     (SELECT count(*) FROM enriched_expense_history))
) reports(report, header_line, n_rows)
