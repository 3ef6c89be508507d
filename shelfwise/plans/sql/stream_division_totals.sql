SELECT * FROM {{ division_totals }} AS t
