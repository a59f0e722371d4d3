WITH records AS (
    SELECT CNPJ, record_no, Colunas_Inconsistentes, unnest([1, 2, 3]) AS place,
           unnest(['REGISTRO_OPERADORA', 'Modalidade', 'UF']) AS name, unnest([RegistroANS, Modalidade, UF]) AS text
    FROM repeated_registry_rows JOIN conflicting_attributes USING (CNPJ)
), cells AS (
    SELECT CNPJ, name || '_Registro' || record_no AS column_name, record_no * 3 - 2 + place AS column_no,
           text || if(name IN string_split(Colunas_Inconsistentes, ', '), ' [INCONSISTENTE]', '') AS cell
    FROM records
    UNION ALL
    SELECT CNPJ, 'Colunas_Inconsistentes', max(Total_Registros) OVER () * 3 + 2, Colunas_Inconsistentes
    FROM conflicting_attributes
    UNION ALL
    SELECT CNPJ, 'Total_Registros', max(Total_Registros) OVER () * 3 + 3, Total_Registros::TEXT
    FROM conflicting_attributes
)
SELECT CNPJ, column_name, column_no::INT AS column_no, cell FROM cells WHERE cell != ''
