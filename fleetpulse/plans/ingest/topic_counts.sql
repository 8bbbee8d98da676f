-- uses: decoded_messages
SELECT topic, count(*) AS messages, count(*) FILTER (reason IS NULL) AS well_formed,
       (SELECT count(*) FROM topic_messages) AS total_messages
FROM decoded_messages
GROUP BY topic
