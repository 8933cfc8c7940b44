-- One row per portion ordered.
SELECT * FROM {{form_days}} WHERE opt_in = 'あり' AND dish <> ''
