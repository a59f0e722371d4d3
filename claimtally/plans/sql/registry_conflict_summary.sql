SELECT (SELECT count(DISTINCT CNPJ) FROM repeated_registry_rows) AS total_cnpjs_duplicados,
       (SELECT count(*) FROM conflicting_attributes) AS total_com_inconsistencia
