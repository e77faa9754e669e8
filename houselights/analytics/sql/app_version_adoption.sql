WITH latest AS (
    SELECT date, string_split(aver, '-')[2] AS platform, string_split(aver, '-')[3] AS version
    FROM play_events
    WHERE date >= 20160717 AND did <> ''
    QUALIFY row_number() OVER (PARTITION BY date, platform, did ORDER BY hour DESC, minute DESC, version DESC) = 1
)
SELECT date, platform, version, count(*) AS devices, count(*) / sum(count(*)) OVER (PARTITION BY date, platform) AS share
FROM latest
GROUP BY date, platform, version
