SELECT DISTINCT s.session_id, s.user_id, s.session_date, i.install_date,
       CAST(datediff('day', s.session_date, i.install_date) AS INTEGER) AS days_before_install
FROM (SELECT session_id, user_id, min(event_date) AS session_date FROM clean_events GROUP BY 1, 2) s
JOIN (SELECT user_id, min(install_date) AS install_date FROM clean_events
      WHERE event_type = 'session_start' AND install_date IS NOT NULL GROUP BY 1) i
  ON i.user_id = s.user_id
WHERE s.session_date < i.install_date
