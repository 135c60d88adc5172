-- Distinct distributor geography.
SELECT DISTINCT upper(trim(distributor_code)) AS distributor_code, country, country_region FROM distributor_master
