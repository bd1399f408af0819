-- Well-formed logged rows whose true class is known.
SELECT * FROM {{well_formed_scores}} WHERE label IN (0, 1, 2)
