-- SMS-eligible profile rows on 2025-06-30.
WITH eligible AS (
    SELECT renter_id, email, phone, last_login
    FROM renter_profiles
    WHERE subscription_status = 'churned'
      AND last_login < TIMESTAMPTZ '2025-05-31 00:00:00+00'
      AND phone IS NOT NULL AND phone <> ''
      AND sms_consent
      AND (dnd_until IS NULL OR dnd_until <= TIMESTAMPTZ '2025-06-30 00:00:00+00')
)
SELECT * FROM eligible
