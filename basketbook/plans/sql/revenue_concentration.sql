WITH banded AS (
    SELECT sum(revenue) AS spend,
           ceil(100 * row_number() OVER (ORDER BY sum(revenue) DESC, user_id) / count(*) OVER ())
               ::INTEGER AS percent_band
    FROM sale
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT * EXCLUDE (so_far, whole), ratio(100 * revenue, whole) AS share_in_revenue,
       ratio(100 * so_far, whole) AS cumulative_share
FROM (
    SELECT percent_band, count(*) AS paying_users, sum(spend) AS revenue,
           min(spend) AS min_user_revenue, sum(sum(spend)) OVER (ORDER BY percent_band) AS so_far,
           sum(sum(spend)) OVER () AS whole
    FROM banded
    GROUP BY percent_band
)
