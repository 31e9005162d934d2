WITH money AS (
    SELECT if(isnan(income), NULL, income) AS income, if(isnan(balance), NULL, balance) AS balance,
           CASE WHEN regexp_full_match(trim(credit_limit, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(credit_limit AS DOUBLE) END AS credit_limit,
           if(isnan(monthly_spend), NULL, monthly_spend) AS monthly_spend,
           if(isnan(prior_monthly_spend), NULL, prior_monthly_spend) AS prior_monthly_spend
    FROM subscribers
),
cells AS (
    SELECT *, unnest(['income', 'balance', 'credit_limit', 'monthly_spend', 'prior_monthly_spend']) AS variable,
           unnest([income, balance, credit_limit, monthly_spend, prior_monthly_spend]) AS x
    FROM money
),
correlations AS (
    SELECT variable, corr(x, income) AS income, corr(x, balance) AS balance, corr(x, credit_limit) AS credit_limit,
           corr(x, monthly_spend) AS monthly_spend, corr(x, prior_monthly_spend) AS prior_monthly_spend
    FROM cells GROUP BY variable HAVING min(x) < max(x)
)
SELECT variable, if(isnan(COLUMNS(* EXCLUDE variable)), NULL, COLUMNS(* EXCLUDE variable)) AS "\0" FROM correlations
