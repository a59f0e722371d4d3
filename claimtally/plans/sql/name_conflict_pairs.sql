WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY folder_year DESC, archive_name DESC, line_id, registry_row) AS place
    FROM joined_lines
    WHERE CNPJ IN (SELECT CNPJ FROM name_conflict_lines)
), firsts AS (
    SELECT * FROM ordered QUALIFY place = min(place) OVER (PARTITION BY CNPJ, RazaoSocial)
)
SELECT a.CNPJ, a.RazaoSocial AS RazaoSocial1, b.RazaoSocial AS RazaoSocial2, a.Trimestre, a.Ano,
       a.ValorDespesas AS ValorDespesas1, b.ValorDespesas AS ValorDespesas2
FROM firsts a JOIN firsts b ON a.CNPJ = b.CNPJ AND a.place < b.place
