WITH watched AS (
    SELECT DISTINCT uuid, date, moment FROM user_events WHERE kind = 'play'
), commented AS (
    SELECT DISTINCT uuid, date, step.moment
    FROM user_events step JOIN watched USING (uuid, date)
    WHERE kind = 'comment' AND step.moment >= watched.moment
), gifted AS (
    SELECT DISTINCT uuid, date, step.moment
    FROM user_events step JOIN commented USING (uuid, date)
    WHERE kind = 'gift' AND step.moment >= commented.moment
), paid AS (
    SELECT DISTINCT uuid, date, step.moment
    FROM user_events step JOIN gifted USING (uuid, date)
    WHERE kind = 'payment' AND step.moment >= gifted.moment
)
SELECT date, count(DISTINCT uuid) AS watched,
    (SELECT count(DISTINCT uuid) FROM commented WHERE date = viewers.date) AS commented,
    (SELECT count(DISTINCT uuid) FROM gifted WHERE date = viewers.date) AS gifted,
    (SELECT count(DISTINCT uuid) FROM paid WHERE date = viewers.date) AS paid
FROM watched viewers
GROUP BY date
