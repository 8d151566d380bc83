WITH RECURSIVE contacts AS (
    SELECT client_id,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email,
           nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') AS phone
    FROM wh_clients
), links AS (
    SELECT a.client_id AS here, b.client_id AS there FROM contacts a JOIN contacts b USING (email)
    UNION SELECT a.client_id, b.client_id FROM contacts a JOIN contacts b USING (phone)
), reachable AS (
    SELECT client_id, client_id AS reached FROM wh_clients
    UNION SELECT client_id, there FROM reachable JOIN links ON here = reached
)
SELECT client_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY client_id
