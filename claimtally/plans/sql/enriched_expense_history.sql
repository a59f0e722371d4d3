SELECT t.*, coalesce(RegistroANS, 'Registro sem match no cadastro') AS RegistroANS,
       coalesce(Modalidade, 'Registro sem match no cadastro') AS Modalidade,
       coalesce(UF, 'Registro sem match no cadastro') AS UF
FROM consolidate_expenses t LEFT JOIN first_registry_rows r USING (CNPJ)
